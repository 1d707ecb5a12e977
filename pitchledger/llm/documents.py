"""Document keys, join helpers and checkpointing shared by the corpus operators."""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from pitchledger.distributed.scratch import ScratchSpace
from pitchledger.distributed.sizing import is_local, spread
from pitchledger.distributed.skew import top_n_per_key
from pitchledger.functions.expressions import named_columns, union_by_name
from pitchledger.session import with_settings
from pitchledger.sources.buckets import BucketSpec

# Composite key of two non-null integers. It distinguishes rows even when ``doc_id`` is null or duplicated.
DOC_KEY = ["doc", "mark"]
NULL_DOC_ID = 2**63 - 1
_KEY_EXPRESSIONS = {
    "doc": f"coalesce(bigint(doc_id), {NULL_DOC_ID})",
    "mark": "xxhash64(doc_id IS NULL, text)",
}
# Maximum rows in the broadcast bitmap. At two integers per row, this is about 40 MB.
_BITMAP_WORDS = 2**20
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def pack_with_key(docs: DataFrame) -> DataFrame:
    """Return the document key plus all input columns nested in a ``row`` struct, to avoid column name collisions."""
    return docs.select(*named_columns(**_KEY_EXPRESSIONS, row="struct(*)"))


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select the document key and ``text``, with nulls replaced by empty strings, partitioned across all cores."""
    return spread(
        docs.select(*named_columns(**_KEY_EXPRESSIONS, text="coalesce(text, '')")),
        *DOC_KEY,
        sized_by=docs,
    )


def bitmap_join(rows: DataFrame, annotations: DataFrame, how: str) -> DataFrame:
    """Join keyed rows to checkpointed ``annotations``, using a bitmap prefilter to avoid shuffling unmatched rows.

    A bitmap of the annotation keys is broadcast, and only rows that hit it take part in the join. The bitmap has a
    fixed size, so very many keys only raise its false positive rate. ``how`` is ``left`` or ``left_anti``.
    """
    bitmap, in_bitmap = _build_key_bitmap(annotations)
    joined = rows.join(bitmap, in_bitmap, "left_semi").join(
        annotations.hint("merge"), DOC_KEY, how
    )
    return union_by_name([joined, rows.join(bitmap, in_bitmap, "left_anti")])


def bitmap_join_distinct(rows: DataFrame, annotations: DataFrame) -> DataFrame:
    """Deduplicate rows by key and inner-join them to checkpointed ``annotations``, prefiltering as in ``bitmap_join``.

    Each task drops its duplicates before the shuffle, so even a row that makes up a third of the table causes no skew.
    """
    candidates = rows.join(*_build_key_bitmap(annotations), "left_semi")
    return (
        top_n_per_key(candidates, DOC_KEY, DOC_KEY, 1)
        .drop("place")
        .join(annotations.hint("merge"), DOC_KEY)
    )


def unpack_rows(rows: DataFrame, **column_exprs: str) -> DataFrame:
    """Flatten the ``row`` struct and append one SQL expression per keyword, replacing any column of the same name."""
    passthrough_columns = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in column_exprs
    ]
    return rows.select(
        *(rows["row"].getField(name).alias(name) for name in passthrough_columns),
        *named_columns(**column_exprs),
    )


class CheckpointStore(ScratchSpace):
    """Scratch tables whose shuffle files are deleted right after writing, so that a corpus is on disk only once.

    Broadcasts and query plans are released too, so the driver holds them for only one step at a time.
    """

    def keep_and_measure(
        self, rows: DataFrame, **metrics: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        with with_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
            result = super().keep_and_measure(rows, **metrics)
        _trigger_driver_gc(rows.sparkSession)
        return result

    def keep_in_buckets(self, rows: DataFrame, buckets: BucketSpec) -> DataFrame:
        """Like ``keep``, for rows already partitioned by ``buckets`` that will be joined on the bucket key."""
        return buckets.read(
            rows.sparkSession, rows.schema, self.write_buckets(rows, buckets)
        )

    def write_buckets(self, rows: DataFrame, buckets: BucketSpec) -> str:
        """Write rows that are already partitioned by ``buckets`` and return the output path."""
        path = self.new_path()
        with with_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
            buckets.append(rows, path)
        return path


def _trigger_driver_gc(spark: SparkSession) -> None:
    """Trigger a driver GC. Spark frees broadcasts only after one, and by default requests one only every 30 minutes.

    Skipped in local mode, where tasks share the driver heap and already cause frequent collections.
    """
    if not is_local(spark):
        spark.sparkContext._jvm.System.gc()


def _build_key_bitmap(annotations: DataFrame) -> tuple[DataFrame, Column]:
    """Return a broadcast bitmap of the document keys, one row per 64-bit word, and the join condition that probes it."""
    key_hash = f"xxhash64({', '.join(DOC_KEY)})"
    word_index = f"pmod(shiftright({key_hash}, 6), {_BITMAP_WORDS})"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = annotations.groupBy(*named_columns(bitmap_word=word_index)).agg(
        *named_columns(bitmap_bits=f"bit_or({bit_mask})")
    )
    return broadcast(bitmap), expr(
        f"{word_index} = bitmap_word AND ({bit_mask} & bitmap_bits) != 0"
    )
