"""Skew-resistant joins and deduplication for data with hot keys."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast


def skew_join(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to the per-key aggregate ``agg_df`` so that Spark can split skewed partitions.

    Adaptive execution splits a skewed join only if both sides come directly from a shuffle. An aggregate is already
    partitioned by its key, so without the rebalance all rows of a hot key would be joined in a single task.
    """
    return df.join(agg_df.hint("rebalance"), list(keys), how)


def join_broadcasting_hot_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], hot_key_filter: str
) -> DataFrame:
    """Inner join ``df`` to a materialized ``lookup_df`` with one row per key, without shuffling rows of hot keys.

    Lookup rows matching the SQL predicate ``hot_key_filter`` are broadcast, so it must bound their size. For example,
    ``count > total / n`` is safe because fewer than n keys can each hold more than 1/n of the rows.
    """
    hot_lookup_df = lookup_df.where(hot_key_filter)
    non_hot_df = df.join(
        broadcast(hot_lookup_df.select(*keys)), list(keys), "left_anti"
    )
    return df.join(broadcast(hot_lookup_df), list(keys)).unionByName(
        non_hot_df.join(lookup_df.where(f"NOT ({hot_key_filter})"), list(keys))
    )


def last_row_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``order`` values for each ``key``."""
    return top_n_per_key(df, [key], [f"{column} DESC" for column in order], 1).drop(
        "place"
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows by ``order`` for each key, with their 1-based row number in ``place``.

    For small ``n``, Spark applies the limit in each partition before the shuffle, so hot keys cause no skew.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}) AS place"
    return df.selectExpr("*", row_number_expr).where(f"place <= {n}")


def replicate_rows(df: DataFrame, count_expr: str, lot: int = 10_000) -> DataFrame:
    """Repeat each row by the SQL expression ``count_expr``, in batches of ``lot`` copies distributed across tasks."""
    batches_df = df.where(f"{count_expr} > 0").selectExpr(
        "*", f"explode(sequence(0L, {count_expr} - 1, {lot}L)) AS _made"
    )
    replicated_df = batches_df.hint("rebalance").selectExpr(
        "*", f"explode(array_repeat(0, int(least({count_expr} - _made, {lot}))))"
    )
    return replicated_df.select(*df.columns)


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream with a flat schema by ``keys``, no matter how late a duplicate arrives.

    Streaming deduplication has no map-side aggregation, so exact duplicates are first dropped within each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable()).dropDuplicates(
        list(keys)
    )
