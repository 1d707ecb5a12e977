"""Bucket the three match tables identically by match id, so that per-match processing needs no shuffle.

One task then reads a match's header, roster and events directly from their files. The rewrite is a one-time cost
that benefits every metric rebuild. Loads work as before: new rows stay unbucketed until the next rewrite, and only
those rows and the replaced ids are shuffled.
"""

import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from pitchledger.distributed.scratch import run_concurrently
from pitchledger.distributed.sizing import (
    MAX_LISTED_GROUPS,
    estimated_bytes,
    find_oversized_groups,
)
from pitchledger.functions.expressions import union_by_name
from pitchledger.sources.buckets import MAX_BUCKETS
from pitchledger.sources.store import TableSpec
from pitchledger.sources.warehouse import MATCH_TABLES, Warehouse

BYTES_PER_BUCKET = 256 * 2**20
# A match with fewer rows than this fits comfortably in a single task.
MIN_OVERSIZED_ROWS = 100_000


def bucket_matches(
    warehouse: Warehouse,
    count: int | None = None,
    retained_rows: Mapping[TableSpec, DataFrame] | None = None,
) -> int:
    """Rewrite the match tables into ``count`` buckets, by default based on their size, and return the bucket count.

    Buckets are not splittable, so a match too large for one bucket is written unbucketed, where Spark can distribute
    it across tasks. No rows change and the metrics stay up to date, unless the caller passes ``retained_rows`` for
    some tables, in which case their other rows are deleted in the same write.
    """
    with warehouse.transaction():
        table_dfs = dict(zip(MATCH_TABLES, warehouse.wide_match_tables))
        if count is None:
            required_buckets = math.ceil(
                sum(map(estimated_bytes, table_dfs.values())) / BYTES_PER_BUCKET
            )
            count = min(
                max(required_buckets, warehouse.spark.sparkContext.defaultParallelism),
                MAX_BUCKETS,
            )
        match_ids_df = union_by_name(df.select("match_id") for df in table_dfs.values())
        rows_per_bucket = match_ids_df.count() // max(min(count, MAX_LISTED_GROUPS), 1)
        oversized_filter = find_oversized_groups(
            match_ids_df, ["match_id"], max(rows_per_bucket, MIN_OVERSIZED_ROWS)
        )
        table_dfs.update(retained_rows or {})

        def rewrite_table(table: TableSpec) -> None:
            warehouse.overwrite_in_buckets(
                table,
                table_dfs[table].where(f"NOT ({oversized_filter or 'false'})"),
                count,
            )
            if oversized_filter:
                warehouse.append(table, table_dfs[table].where(oversized_filter))

        run_concurrently(
            warehouse.spark, *(partial(rewrite_table, table) for table in table_dfs)
        )
    return count
