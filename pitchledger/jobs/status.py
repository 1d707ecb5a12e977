"""Operational reports on warehouse contents and load history, built from the warehouse tables."""

from pyspark.sql import DataFrame

from pitchledger.functions.events import EVENT_TOTALS
from pitchledger.functions.expressions import (
    named_columns,
    union_by_name,
    sum_columns,
    with_columns,
)
from pitchledger.functions.fixed_point import (
    from_decimal,
    from_fixed_point,
    to_fixed_point,
)
from pitchledger.operators.changes import IS_FAILURE
from pitchledger.sources.warehouse import (
    FILE_REPORTS,
    MATCHES,
    METRIC_TABLES,
    PLAYER_MATCH_STATS,
    RUNS,
    WARNINGS,
    Warehouse,
)


def warehouse_status(warehouse: Warehouse) -> DataFrame:
    """Return a single-row summary with the load count, last load time, manifest totals and corrected match count."""
    source_dfs = [
        warehouse.read(RUNS).selectExpr("true AS is_run", "run_at"),
        warehouse.manifest.select("is_owner", "n_events"),
        warehouse.read(MATCHES).where("corrected").select("corrected"),
    ]
    return union_by_name(source_dfs).agg(
        *named_columns(
            runs="count(is_run)",
            last_run_at="max(run_at)",
            matches="count_if(is_owner)",
            shadowed="count_if(NOT is_owner)",
            total_events="coalesce(sum(IF(is_owner, n_events, 0)), 0)",
            corrected_matches="count(corrected)",
        )
    )


def match_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the header, source file and row totals for every match id found in any match table.

    Totals are computed from the tables rather than read from the manifest.
    """
    headers, rosters, events = warehouse.match_tables
    count_columns = ("n_headers", "n_players", "minutes", "n_events")
    combined_df = union_by_name(
        [
            headers.selectExpr("match_id", "1L AS n_headers"),
            rosters.selectExpr("match_id", "1L AS n_players", "minutes"),
            events.selectExpr("match_id", "1L AS n_events", "type", "xg"),
        ]
    )
    totals = (
        combined_df.where("match_id IS NOT NULL")
        .groupBy("match_id")
        .agg(*sum_columns(*count_columns), *named_columns(xg=EVENT_TOTALS["xg"]))
    )
    metrics = (
        warehouse.read(PLAYER_MATCH_STATS)
        .groupBy("match_id")
        .agg(*named_columns(stat_rows="count(*)", player_goals="sum(goals)"))
    )
    owner_records = warehouse.manifest.where("is_owner")
    inventory = (
        totals.join(headers, "match_id", "left")
        .join(
            owner_records.selectExpr(
                "match_id", "source_path", "sha256", "ingested_in AS written_in"
            ),
            "match_id",
            "left",
        )
        .join(metrics, "match_id", "left")
    )
    zero_fill_exprs = {
        column: f"coalesce({column}, 0)"
        for column in (*count_columns, "stat_rows", "player_goals")
    }
    return with_columns(inventory, xg=from_decimal("xg"), **zero_fill_exprs)


def metric_totals(warehouse: Warehouse) -> DataFrame:
    """Return control totals for both metric tables. Minutes, goals and passes must reconcile between them."""
    agg_exprs = {
        "n_rows": "count(*)",
        "players": "count(DISTINCT player_id)",
        **{
            column: f"coalesce(sum({column}), 0)"
            for column in ("minutes", "goals", "passes")
        },
        "xg": from_fixed_point(f"sum({to_fixed_point('xg')})"),
    }
    return union_by_name(
        warehouse.read(table).agg(
            *named_columns(table_name=f"'{table.name}'", **agg_exprs)
        )
        for table in METRIC_TABLES
    )


def run_history(warehouse: Warehouse) -> DataFrame:
    """Return one row per load with its counts, whether it changed stored data and whether every file passed."""
    return with_columns(
        warehouse.read(RUNS),
        data_changed="processed + removed > 0",
        succeeded="failed = 0",
    )


def last_file_report(warehouse: Warehouse) -> DataFrame:
    """Return the per-file report for the latest load."""
    return warehouse.read(FILE_REPORTS).where(f"run_no = {warehouse.run_count}")


def last_warnings(warehouse: Warehouse) -> DataFrame:
    """Return the data quality warnings for the matches written by the latest load."""
    return warehouse.read(WARNINGS).where(f"run_no = {warehouse.run_count}")


def quarantined_files(warehouse: Warehouse) -> DataFrame:
    """Return the files that failed in the latest load, with the error, failed run count and ``last_good_kept`` flag.

    The flag is true if the warehouse still stores the match claimed by an invalid file, or any match loaded from
    the path of an unreadable file.
    """
    owner_records = warehouse.manifest.where("is_owner")
    failures = warehouse.read(FILE_REPORTS).where(IS_FAILURE)
    failure_counts = failures.groupBy("path").agg(
        *named_columns(failed_runs="count(*)")
    )
    latest_report = last_file_report(warehouse)
    invalid_files = latest_report.where("status = 'invalid'").join(
        owner_records.selectExpr("match_id", "true AS kept"), "match_id", "left"
    )
    source_paths = owner_records.selectExpr(
        "source_path AS path", "true AS kept"
    ).distinct()
    unreadable_files = latest_report.where("status = 'unreadable'").join(
        source_paths, "path", "left"
    )
    return (
        invalid_files.unionByName(unreadable_files)
        .join(failure_counts, "path")
        .selectExpr(
            "path",
            "match_id",
            "code",
            "location",
            "failed_runs",
            "kept IS NOT NULL AS last_good_kept",
            "message",
        )
    )
