"""Size-based heuristics for broadcasting, repartitioning and handling oversized groups."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, spark_partition_id

# About 100 MB, assuming a few hundred bytes per row (a path, a hash and some ids).
MAX_BROADCAST_ROWS = 300_000
# Limit for a single id column, which uses about the same memory in a hash table.
MAX_BROADCAST_IDS = 2_000_000
MAX_LISTED_GROUPS = 1_000

_SMALLEST_SPLIT_BYTES = 4 * 2**20


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is within the limit; otherwise the join shuffles."""
    return broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else rows


def estimated_bytes(rows: DataFrame) -> int:
    """Return the plan's estimated size without running a job. For a table scan it is based on file sizes."""
    return int(rows._jdf.queryExecution().analyzed().stats().sizeInBytes())


def get_parallelism(rows: DataFrame) -> int:
    """Return the partition count for compute-heavy stages, whose per-row cost adaptive execution cannot estimate."""
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    return (
        num_cores
        if is_local(spark)
        else max(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def spread(rows: DataFrame, *key: str, sized_by: DataFrame | None = None) -> DataFrame:
    """Repartition a small input so that expensive per-row work uses every core. Large inputs are not shuffled."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = (
        estimated_bytes(rows if sized_by is None else sized_by)
        < num_cores * _SMALLEST_SPLIT_BYTES
    )
    return rows.repartition(num_cores, *key) if is_small else rows


def build_range_predicate(keys: DataFrame, column: str, ranges: int = 32) -> str:
    """Build a bounded-length SQL predicate that covers all the integer keys and enables Parquet file skipping."""
    grouped = keys.repartitionByRange(ranges, column).groupBy(
        spark_partition_id().alias("range")
    )
    bounds = grouped.agg(F.min(column), F.max(column)).dropna().collect()
    return (
        " OR ".join(
            f"{column} BETWEEN {low} AND {high}" for _, low, high in sorted(bounds)
        )
        or "false"
    )


def find_oversized_groups(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> str | None:
    """Return a SQL predicate matching every group with more than ``max_rows`` rows, or None if there are none.

    False positives are possible. With more than ``MAX_LISTED_GROUPS`` oversized groups, it matches all rows.
    """
    key_hash_expr = f"xxhash64({', '.join(keys)})"
    counts_df = rows.groupBy(*keys).count()
    oversized_hashes = (
        counts_df.where(f"count > {max_rows}")
        .selectExpr(key_hash_expr)
        .take(MAX_LISTED_GROUPS + 1)
    )
    if not oversized_hashes:
        return None
    if len(oversized_hashes) > MAX_LISTED_GROUPS:
        return "true"
    return f"{key_hash_expr} IN ({', '.join(str(row[0]) for row in oversized_hashes)})"


def solve_groups_by_size(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    in_task: Callable[[pa.Table], dict],
    columns: str,
    across_tasks: Callable[[DataFrame], DataFrame],
    max_task_rows: int,
) -> DataFrame:
    """Process groups of up to ``max_task_rows`` rows with ``applyInArrow``, and larger groups as distributed jobs.

    ``in_task`` maps one group's rows to arrays matching the DDL schema ``columns``. ``across_tasks`` maps the rows of
    all larger groups to the keys and the same columns. ``rows`` is scanned several times, so materialize it first.
    """

    def apply_to_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        result = pa.table(in_task(group))
        for index, (name, value) in enumerate(zip(keys, key)):
            result = result.add_column(index, name, pa.repeat(value, result.num_rows))
        return result

    schema = f"{rows.select(*keys).schema.toNullable().toDDL()}, {columns}"
    oversized_filter = find_oversized_groups(rows, keys, max_task_rows)
    small_groups_df = (
        rows.where(f"NOT ({oversized_filter})") if oversized_filter else rows
    )
    result_df = (
        small_groups_df.repartition(get_parallelism(rows), *keys)
        .groupBy(*keys)
        .applyInArrow(apply_to_group, schema)
    )
    return (
        result_df.unionByName(across_tasks(rows.where(oversized_filter)))
        if oversized_filter
        else result_df
    )
