"""Helpers for reading and writing the library's own Parquet folders."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from pitchledger.distributed.sizing import estimated_bytes
from pitchledger.functions.expressions import named_columns
from pitchledger.session import with_settings
from pitchledger.sources.filesystem import without_wildcards

MIN_BYTES_PER_TASK = 256 * 1024
# Rows take about 20 times as much space during a sort as in a compressed file.
MAX_BYTES_PER_SORT = 12 * 2**20


@dataclass(frozen=True)
class ParquetLayout:
    """Physical layout: the sort ``order`` within files, a ``partition`` column and a ``lookup`` column.

    Each row group gets a Bloom filter on the lookup column, so point lookups can skip it even when min/max statistics
    are not selective. Parquet omits the filter when the column's dictionary already serves as an exact filter.
    """

    order: Sequence[str] = ()
    partition: str | None = None
    lookup: str | None = None

    @property
    def options(self) -> dict[str, str]:
        bloom_filter = {
            f"parquet.bloom.filter.enabled#{self.lookup}": "true",
            # Parquet keeps the smallest adequate filter among candidate sizes from 1 MB down to 4 KB.
            "parquet.bloom.filter.adaptive.enabled": "true",
            f"parquet.bloom.filter.candidates.number#{self.lookup}": "9",
        }
        return {"compression": "zstd"} | (bloom_filter if self.lookup else {})


def write_parquet(
    rows: DataFrame,
    path: str,
    layout: ParquetLayout = ParquetLayout(),
    /,
    **measures: str,
) -> dict[str, Any]:
    """Write a new zstd-compressed Parquet folder and return the ``measures`` aggregates, observed in the same pass."""
    observation = Observation()
    partition_columns = [layout.partition] if layout.partition else []
    if measures:
        rows = rows.observe(observation, *named_columns(**measures))
    if layout.order:
        rows = rows.sortWithinPartitions(*partition_columns, *map(expr, layout.order))
    rows.write.options(**layout.options).parquet(path, partitionBy=layout.partition)
    return observation.get if measures else {}


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read Parquet folders with an explicit schema, or return an empty DataFrame if no paths are given.

    Spark starts one task per small file, and each task then writes more small files, so small inputs are
    coalesced. Larger tables are unaffected.
    """
    if not paths:
        return create_empty_df(spark, schema)
    df = spark.read.schema(schema).parquet(*map(without_wildcards, paths))
    num_partitions = max(1, math.ceil(estimated_bytes(df) / MIN_BYTES_PER_TASK))
    return (
        df.coalesce(num_partitions)
        if num_partitions < spark.sparkContext.defaultParallelism
        else df
    )


def limit_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits each task to the row groups it can sort in memory (at least one)."""
    split_bytes = min(
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        MAX_BYTES_PER_SORT,
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": split_bytes // 32,
    }
    return with_settings(spark, {key: str(size) for key, size in settings.items()})


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    return spark.sql(
        f"SELECT inline(CAST(array() AS array<{schema.simpleString()}>)) LIMIT 0"
    )
