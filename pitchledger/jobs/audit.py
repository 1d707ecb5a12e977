"""Independent, read-only data quality checks to run on a warehouse after loads."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pitchledger.distributed.scratch import ScratchSpace
from pitchledger.functions.expressions import union_by_name
from pitchledger.operators.audits import check_invariants
from pitchledger.operators.differences import count_differences
from pitchledger.operators.digests import ALTERED_FLAG_COLUMNS, find_altered_matches
from pitchledger.operators.metrics import player_match_stats, player_season_stats
from pitchledger.sources.warehouse import (
    LOAD_TABLES,
    MATCH_TABLES,
    METRIC_TABLES,
    PLAYER_MATCH_STATS,
    PLAYER_SEASON_STATS,
    Warehouse,
)

log = logging.getLogger(__name__)


class AuditError(RuntimeError):
    """Raised when a warehouse violates at least one invariant."""


@dataclass(frozen=True)
class Audit:
    """The result of an audit. ``checks`` holds the detailed results, and ``failed`` names the failed checks."""

    checks: DataFrame
    failed: tuple[str, ...]

    @property
    def passed(self) -> bool:
        return not self.failed

    def raise_on_failure(self) -> None:
        if self.failed:
            raise AuditError(f"failed checks: {', '.join(self.failed)}")


def audit_warehouse(spark: SparkSession, root: str) -> Audit:
    """Run every check on the committed state of the warehouse at ``root``, without stopping at the first failure.

    A table with missing files is checked using its remaining files, and fails the audit as ``lost_<table>``.
    """
    warehouse = Warehouse(spark, root)
    tables = warehouse.salvaged_match_tables.core()
    results = (
        check_invariants(tables, warehouse.manifest).toArrow().sort_by("check_name")
    )
    failed = tuple(
        check["check_name"] for check in results.to_pylist() if not check["passed"]
    )
    failed += tuple(
        f"lost_{t.name}"
        for t in (*MATCH_TABLES, *METRIC_TABLES, *LOAD_TABLES)
        if warehouse.is_damaged(t)
    )
    if failed:
        log.warning(
            "the warehouse at %s fails these checks: %s", root, ", ".join(failed)
        )
    return Audit(spark.createDataFrame(results), failed)


def audit_contents(spark: SparkSession, root: str) -> Audit:
    """Report every match at ``root`` whose stored values changed after being written, with the affected tables."""
    warehouse = Warehouse(spark, root)
    altered_df = find_altered_matches(
        warehouse.salvaged_match_tables, warehouse.manifest
    )
    findings_df, altered_flags = ScratchSpace(spark, "altered").keep_and_measure(
        altered_df.select("match_id", "source_path", *ALTERED_FLAG_COLUMNS),
        **{name: f"any({name})" for name in ALTERED_FLAG_COLUMNS},
    )
    return Audit(findings_df, tuple(filter(altered_flags.get, ALTERED_FLAG_COLUMNS)))


def audit_metrics(spark: SparkSession, root: str) -> Audit:
    """Reconcile both metric tables at ``root`` with a full rebuild. A table that is absent or missing files fails."""
    warehouse = Warehouse(spark, root)
    with ScratchSpace(spark, "expected-metrics") as scratch:
        match_stats_df = scratch.keep(player_match_stats(*warehouse.match_tables))
        comparisons = [
            (PLAYER_MATCH_STATS, match_stats_df, ("match_id", "player_id")),
            (
                PLAYER_SEASON_STATS,
                player_season_stats(match_stats_df),
                PLAYER_SEASON_STATS.key,
            ),
        ]
        has_no_differences = (
            "missing_keys + extra_keys + differing_keys + repeated_keys = 0"
        )
        results = union_by_name(
            count_differences(
                warehouse.salvage(table), expected_df, key_columns
            ).selectExpr(
                f"'{table.name}' AS table_name",
                "*",
                f"{warehouse.is_intact(table)} AND {has_no_differences} AS passed",
            )
            for table, expected_df, key_columns in comparisons
        ).toArrow()
    failed = tuple(
        check["table_name"] for check in results.to_pylist() if not check["passed"]
    )
    return Audit(spark.createDataFrame(results), failed)
