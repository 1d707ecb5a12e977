"""Parquet folders in Spark's bucketed layout, so joins and aggregations on the bucket key avoid a shuffle.

Spark only gets bucketing metadata from its catalog, so the folder is registered as an external table while it is
written or opened, then dropped. No persistent metastore is required, and no data files are ever deleted.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitchledger.sources.filesystem import generate_unique_name

# Matches Spark's limit on the number of buckets.
MAX_BUCKETS = 100_000

COLOCATED_JOIN_CONF = {
    # Allow single-column bucketing to satisfy joins that have additional join keys.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Skip the sort when each bucket consists of a single sorted file.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` buckets hashed on the first ``order`` column, with files sorted by all ``order`` columns."""

    count: int
    order: Sequence[str]

    def __post_init__(self):
        if not 1 <= self.count <= MAX_BUCKETS:
            raise ValueError(f"the number of buckets must be from 1 to {MAX_BUCKETS}")

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition by the bucket key into one partition per bucket."""
        return rows.repartition(self.count, self.order[0])

    def append(
        self, rows: DataFrame, path: str, options: Mapping[str, str] | None = None
    ) -> None:
        """Append rows to the folder. Each task writes one file per bucket it holds, so call ``arrange`` first."""
        with self._entered(
            rows.sparkSession,
            rows.schema,
            path,
            {"compression": "zstd", **(options or {})},
        ) as table_name:
            rows.write.insertInto(table_name)

    def read(self, spark: SparkSession, schema: StructType, path: str) -> DataFrame:
        """Read a snapshot of the folder. Later appends do not affect the result."""
        with self._entered(spark, schema, path, {}) as table_name:
            return spark.table(table_name)

    @contextmanager
    def _entered(
        self,
        spark: SparkSession,
        schema: StructType,
        path: str,
        options: Mapping[str, str],
    ) -> Iterator[str]:
        table_name = generate_unique_name("buckets").replace("-", "_")
        # Disable globbing so that brackets and asterisks in the path are treated literally.
        options_sql = ", ".join(
            f"'{key}' '{value}'"
            for key, value in {"__globPaths__": "false", **options}.items()
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet OPTIONS ({options_sql})"
            f" CLUSTERED BY ({self.order[0]}) SORTED BY ({', '.join(self.order)}) INTO {self.count:d} BUCKETS"
            " LOCATION :path",
            args={"path": str(path)},
        )
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE {table_name}")
