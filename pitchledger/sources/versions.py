"""Landing storage backed by a table of file versions, from which any past delivery can be replayed."""

from dataclasses import dataclass, replace
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    lit,
    map_from_arrays,
    spark_partition_id,
    try_element_at,
)

from pitchledger.distributed.scratch import ScratchSpace
from pitchledger.distributed.sizing import (
    MAX_BROADCAST_IDS,
    MAX_BROADCAST_ROWS,
    spread,
    get_parallelism,
)
from pitchledger.distributed.skew import last_row_per_key
from pitchledger.functions.expressions import with_columns
from pitchledger.operators.documents import (
    with_fingerprint,
    json_parsing_context,
    with_claimed_match_id,
)
from pitchledger.schemas import BOOLEAN, INT, LONG, STRING, struct
from pitchledger.sources.landing import MATCH_FILE_SUFFIX, Batches, batch_ranks
from pitchledger.sources.parquet import read_parquet

INDEX_SCHEMA = struct(
    version_id=LONG,
    delivery=INT,
    batch=STRING,
    path=STRING,
    deletion=BOOLEAN,
    sha256=STRING,
    claim=LONG,
)


def with_path(versions: DataFrame) -> DataFrame:
    """Add each version's ``path`` and a ``deletion`` flag that marks tombstones."""
    return with_columns(
        versions,
        path="concat_ws('/', batch, folder, file_name)",
        deletion="content IS NULL",
    )


def get_current_versions(versions: DataFrame, delivery: int | None = None) -> DataFrame:
    """Return the latest version per ``path`` as of a delivery (by default the last), excluding deleted files."""
    delivered_df = (
        versions if delivery is None else versions.where(f"delivery <= {delivery:d}")
    )
    return last_row_per_key(delivered_df, "path", ["version_id"]).where("NOT deletion")


def match_files(versions: DataFrame, batches: Batches) -> DataFrame:
    """Keep the versions whose ``path`` is a match file in the given batches, and add their ``batch_rank``."""
    rank = lit(None)
    if ranks := batch_ranks(batches):
        rank = try_element_at(
            map_from_arrays(lit(list(ranks)), lit(list(ranks.values()))), "batch"
        )
    ranked_df = versions.withColumn("batch_rank", rank.cast("int"))
    return ranked_df.where(
        f"batch_rank IS NOT NULL AND endswith(path, '{MATCH_FILE_SUFFIX}')"
    )


def with_index_columns(versions: DataFrame) -> DataFrame:
    """Add the ``INDEX_SCHEMA`` columns. Versions are immutable, so each needs to be hashed and parsed only once."""
    return with_claimed_match_id(
        with_fingerprint(with_path(spread(versions, "version_id")))
    )


def with_content(versions: DataFrame, files: DataFrame, file_count: int) -> DataFrame:
    """Join ``content`` onto ``files`` by ``version_id``, using a hash join so that content is never sorted.

    If the rows are too large to broadcast but their ids are not, a semi-join avoids shuffling unrelated content.
    """
    content_df = versions.select("version_id", "content")
    if MAX_BROADCAST_ROWS < file_count <= MAX_BROADCAST_IDS:
        content_df = content_df.join(
            broadcast(files.select("version_id")), "version_id", "left_semi"
        )
    hinted_df = files.hint(
        "broadcast" if file_count <= MAX_BROADCAST_ROWS else "shuffle_hash"
    )
    return content_df.join(hinted_df, "version_id")


def get_current_files(
    versions: DataFrame, scratch: ScratchSpace, delivery: int | None = None
) -> DataFrame:
    """Like ``get_current_versions``, but include ``content``, which is neither read nor sorted to select the versions."""
    metadata_df = with_columns(with_path(versions), deletion="false").drop("content")
    files = with_content(
        versions, *scratch.keep_and_count(get_current_versions(metadata_df, delivery))
    )
    return spread(files.where("content IS NOT NULL"), "path", sized_by=versions)


@dataclass(frozen=True)
class VersionLanding:
    """A snapshot of landing storage as of ``delivery`` (None for the latest), read from ``versions`` via ``index``."""

    versions: DataFrame
    index: DataFrame
    batches: Batches
    deliveries: tuple[int, ...] = ()
    delivery: int | None = None

    @classmethod
    def of(cls, versions: DataFrame, batches: Batches) -> Self:
        """Index a table of file versions and collect its distinct deliveries."""
        with json_parsing_context(versions.sparkSession):
            index, metrics = ScratchSpace(
                versions.sparkSession, "file-index"
            ).keep_and_measure(
                with_index_columns(versions).select(*INDEX_SCHEMA.names),
                deliveries="collect_set(delivery)",
            )
        return cls(versions, index, batches, tuple(sorted(metrics["deliveries"])))

    @classmethod
    def changed_by(
        cls,
        delivery: int,
        indexed_versions: DataFrame,
        batches: Batches,
        scratch: ScratchSpace,
    ) -> tuple[Self, DataFrame]:
        """Return the subset of the storage affected by one delivery, and the affected match ids.

        A match is affected if a delivered path claims it or ever has; all current files that claim it are included.
        ``indexed_versions`` must be stored as Parquet. Content is read only from data files with an included version.
        """
        index = indexed_versions.where(f"delivery <= {delivery:d}").selectExpr(
            *INDEX_SCHEMA.names, "_metadata.file_path AS holder"
        )
        is_new = f"delivery = {delivery:d}"
        affected_ids = (
            index.join(index.where(is_new), "path", "left_semi")
            .select("claim")
            .dropna()
            .distinct()
        )
        current_df = get_current_versions(index)
        affected_df, metrics = scratch.keep_and_measure(
            current_df.join(affected_ids, "claim", "left_semi").unionByName(
                current_df.where(f"{is_new} AND claim IS NULL")
            ),
            holders="collect_set(holder)",
        )
        versions = read_parquet(
            indexed_versions.sparkSession,
            indexed_versions.schema,
            *map(unquote, metrics["holders"]),
        )
        return cls(versions, affected_df, batches), affected_ids.toDF("match_id")

    def after(self, delivery: int | None) -> Self:
        return replace(self, delivery=delivery)

    def only(self, *batches: str) -> Self:
        """Return a copy of this source that scans only the given batches."""
        return replace(self, batches=batches)

    def current_claims(self) -> DataFrame:
        files = get_current_versions(
            match_files(self.index, self.batches), self.delivery
        )
        return files.select("path", "batch_rank", "sha256", "claim", "version_id")

    def claims(self, manifest: DataFrame, scratch: ScratchSpace) -> DataFrame:
        return self.current_claims()

    def locate(self, files: DataFrame) -> DataFrame:
        join_keys = ["path", "sha256"]
        return files.join(
            get_current_versions(self.index, self.delivery).select(
                *join_keys, "version_id"
            ),
            join_keys,
        )

    def fetch(self, files: DataFrame, file_count: int) -> DataFrame:
        num_partitions = max(1, min(file_count, get_parallelism(files)))
        partitioned_df = files.repartitionByRange(num_partitions, "claim").withColumn(
            "task", spark_partition_id()
        )
        return (
            with_content(self.versions, partitioned_df, file_count)
            .repartitionById(num_partitions, "task")
            .drop("task")
        )

    def missing(self, files: DataFrame) -> DataFrame:
        return files.join(
            get_current_versions(self.index, self.delivery), "path", "left_anti"
        )
