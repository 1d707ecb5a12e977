"""Partition a corpus into size-limited shards using extendible hashing.

A shard contains the documents whose id hash starts with a given bit prefix, and only oversized shards are split on
the next bit (Fagin et al., "Extendible Hashing", 1979). A document's shard can therefore be looked up from its id
alone, and as the corpus grows, documents move only when their shard splits.

The directory is a table keyed by hash prefix. Spark sums bytes per directory cell, rolls the sums up to all shorter
prefixes, and maps each cell to the shortest prefix within the size limit. Oversized cells get their own deeper
directory, so that a single skewed bucket does not double the size of the whole directory.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from pitchledger.distributed.sizing import broadcast_if_small, get_parallelism
from pitchledger.distributed.skew import skew_join
from pitchledger.functions.expressions import named_columns, with_columns
from pitchledger.llm.documents import CheckpointStore, pack_with_key, unpack_rows
from pitchledger.sources.parquet import read_parquet

# Target bytes of text per write task. If the shard size limit is larger, that is used instead.
BYTES_PER_WRITER = 64 * 2**20

_HASH_BITS = 62
# Cells average 1/16 of a shard, so that few of them need a deeper directory.
_EXTRA_DEPTH_BITS = 4
_CELL_AGGREGATES = {
    "bytes": "sum(bytes)",
    "lowest": "min(lowest)",
    "highest": "max(highest)",
}
# monotonically_increasing_id() stores the row number in this many low bits, and the partition id above them.
_ROW_BITS = 33


def assign_shards(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Add ``n_bytes`` (the UTF-8 size of the text), the assigned ``shard`` and its ``depth``.

    A shard's name is ``h`` followed by its ``depth`` prefix bits, and its texts total at most ``max_bytes``.
    Rows with the same id, such as null ids and duplicate rows, cannot be split by hash. If they exceed the limit
    together, they go to overflow shards with an extra suffix. Only a single oversized text can exceed the limit,
    and it gets its own shard. Null and empty texts count as zero bytes.
    """
    return _assign_shards_with_total_bytes(docs, max_bytes)[0]


def write_shards(docs: DataFrame, folder: str, max_bytes: int) -> DataFrame:
    """Write each shard from ``assign_shards`` as one Parquet file under the new ``folder``, and read them back.

    The number of write tasks scales with the corpus size, which keeps the per-task sort bounded.
    """
    assigned, total_bytes = _assign_shards_with_total_bytes(docs, max_bytes)
    n_partitions = max(
        math.ceil(total_bytes / max(max_bytes, BYTES_PER_WRITER)), get_parallelism(docs)
    )
    sorted_df = assigned.repartition(n_partitions, "shard").sortWithinPartitions(
        "shard", "doc_id"
    )
    sorted_df.write.parquet(folder, partitionBy="shard", compression="zstd")
    return read_parquet(docs.sparkSession, assigned.schema, folder)


def _assign_shards_with_total_bytes(
    docs: DataFrame, max_bytes: int
) -> tuple[DataFrame, int]:
    """Return the result of ``assign_shards`` and the total text size in bytes."""
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    spark = docs.sparkSession
    rows = pack_with_key(docs).select(
        "row",
        *named_columns(
            hash=f"shiftrightunsigned(xxhash64(doc), {64 - _HASH_BITS})",
            n_bytes="bigint(coalesce(octet_length(row.text), 0))",
            bucket="CAST(NULL AS struct<depth int, overflows boolean>)",
        ),
    )
    directory_checkpoints = CheckpointStore(spark, "directory")
    depth = 0
    has_overflow = False
    with CheckpointStore(spark, "sizes") as size_checkpoints:
        sizes = rows.select("hash", "n_bytes")
        pending, metrics = size_checkpoints.keep_and_measure(
            sizes, unsettled="coalesce(sum(n_bytes), 0)"
        )
        total_bytes = metrics["unsettled"]
        while metrics["unsettled"] is not None:
            required_bits = math.ceil(
                math.log2(max(metrics["unsettled"] / max_bytes, 1))
            )
            min_depth, depth = depth, min(
                depth + required_bits + _EXTRA_DEPTH_BITS, _HASH_BITS
            )
            cell = f"shiftright(hash, {_HASH_BITS - depth})"
            pending = with_columns(pending, cell=cell)
            directory, metrics = directory_checkpoints.keep_and_measure(
                _build_bucket_directory(pending, min_depth, depth, max_bytes),
                cells="count(*)",
                unsettled="max(IF(found IS NULL, bytes, NULL))",
                overflows="any(found.overflows)",
            )
            entries = broadcast_if_small(
                directory.select("cell", "found"), metrics["cells"]
            )
            rows = with_columns(rows, cell=cell).join(entries, "cell", "left")
            rows = with_columns(rows, bucket="coalesce(bucket, found)").drop("found")
            pending = pending.join(entries.where("found IS NULL"), "cell", "left_semi")
            has_overflow = has_overflow or metrics["overflows"]

    prefix = f"bin(shiftright(hash, {_HASH_BITS} - bucket.depth))"
    rows = with_columns(rows, shard=f"concat('h', lpad({prefix}, bucket.depth, '0'))")
    if has_overflow:
        overflow_rows = directory_checkpoints.keep(
            _assign_overflow_pages(rows.where("bucket.overflows"), max_bytes)
        )
        rows = rows.where("NOT bucket.overflows").unionByName(overflow_rows)
    return (
        unpack_rows(rows, n_bytes="n_bytes", depth="bucket.depth", shard="shard"),
        total_bytes,
    )


def _build_bucket_directory(
    pending: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Return each non-empty ``cell`` of ``depth`` bits with its ``bytes`` and bucket (``found``, null if pending)."""
    sizes = pending.select(
        "cell", *named_columns(bytes="n_bytes", lowest="hash", highest="hash")
    )
    cells = sizes.groupBy("cell").agg(
        *named_columns(**_CELL_AGGREGATES, rows="count(*)")
    )
    ancestors = cells.selectExpr(
        "*", f"explode(sequence({min_depth}, {depth})) AS depth"
    )
    ancestors = with_columns(ancestors, prefix=f"shiftright(cell, {depth} - depth)")
    buckets = ancestors.groupBy("depth", "prefix").agg(
        *named_columns(**_CELL_AGGREGATES, rows="sum(rows)")
    )
    eligible_buckets = buckets.where(
        f"bytes <= {max_bytes} OR lowest = highest"
    ).select(
        "depth",
        "prefix",
        *named_columns(
            found=f"struct(depth, bytes > {max_bytes} AND rows > 1 AS overflows)"
        ),
    )
    joined = skew_join(ancestors, eligible_buckets, ["depth", "prefix"], "left")
    return joined.groupBy("cell", "bytes").agg(*named_columns(found="min(found)"))


def _assign_overflow_pages(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Append an overflow page suffix to ``shard``. Each page holds rows from one partition and one size class.

    Row numbering is non-deterministic across task retries, so the result must be checkpointed before use.
    """
    sorted_df = with_columns(
        rows, size_class="length(bin(n_bytes))"
    ).sortWithinPartitions("shard", "size_class")
    numbered = sorted_df.withColumn("number", monotonically_increasing_id())
    page = (
        f"number % {2**_ROW_BITS} DIV greatest(shiftright({max_bytes}L, size_class), 1)"
    )
    shard = (
        f"concat_ws('-', shard, shiftright(number, {_ROW_BITS}), size_class, {page})"
    )
    return with_columns(numbered, shard=shard).select(*rows.columns)
