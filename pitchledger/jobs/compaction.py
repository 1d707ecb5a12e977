"""Compact the match tables into a read-optimised, plain Parquet copy: a few large files per competition and season."""

from functools import partial

from pyspark.sql import DataFrame

from pitchledger.distributed.scratch import run_concurrently
from pitchledger.functions.expressions import named_columns, union_by_name
from pitchledger.sources.dataset import MatchTables
from pitchledger.sources.seasons import write_by_season
from pitchledger.sources.warehouse import EVENTS, MATCHES, PLAYERS


class RowCountMismatchError(RuntimeError):
    """Raised when a compacted table's row count differs from that of its source."""


def compact(tables: MatchTables, folder: str) -> DataFrame:
    """Write the three tables under ``folder``, validate their row counts, and return per-partition statistics."""
    spark = tables.headers.sparkSession

    def compact_table(
        name: str, source_df: DataFrame, sort_columns: tuple[str, ...]
    ) -> DataFrame:
        compacted_df = write_by_season(
            source_df, tables.headers, f"{folder}/{name}", sort_columns
        )
        if (actual_count := compacted_df.count()) != (
            expected_count := source_df.count()
        ):
            raise RowCountMismatchError(
                f"{name} has {actual_count} rows after compaction instead of {expected_count}"
            )
        return compacted_df.selectExpr(
            f"'{name}' AS table_name",
            "competition",
            "season",
            "match_id",
            "_metadata.file_name",
        )

    row_location_dfs = run_concurrently(
        spark,
        partial(compact_table, "match_headers", tables.headers, MATCHES.order),
        partial(compact_table, "match_rosters", tables.rosters, PLAYERS.order),
        partial(compact_table, "match_events", tables.events, EVENTS.order),
    )
    return (
        union_by_name(row_location_dfs)
        .groupBy("table_name", "competition", "season", "match_id", "file_name")
        .count()
        .groupBy("table_name", "competition", "season")
        .agg(
            *named_columns(
                n_rows="sum(count)",
                n_matches="count(DISTINCT match_id)",
                n_files="count(DISTINCT file_name)",
            )
        )
    )
