"""Maintenance plans for a dataset's match tables: upserts, deletes, metric refreshes, repairs, purges and audits."""

from pyspark.sql import DataFrame, SparkSession

from pitchledger import schemas
from pitchledger.distributed.scratch import materialize, new_scratch_path
from pitchledger.functions.expressions import (
    literal_columns,
    named_columns,
    coalesce_to_zero,
    union_by_name,
)
from pitchledger.jobs import audit, compaction, merge, repair, status
from pitchledger.jobs.bucketing import bucket_matches
from pitchledger.jobs.metrics import (
    Metrics,
    rebuild_metrics,
    refresh_metrics,
    update_metrics,
)
from pitchledger.jobs.purge import purge
from pitchledger.operators import audits, corrections, digests
from pitchledger.operators.changes import find_matches_missing_from_source
from pitchledger.operators.flatten import flatten
from pitchledger.operators.metrics import PLAYER_SEASON_COLUMNS
from pitchledger.sources.dataset import Dataset
from pitchledger.sources.filesystem import without_wildcards
from pitchledger.sources.store import TableSpec
from pitchledger.sources.warehouse import (
    MANIFEST,
    MATCH_TABLES,
    PLAYER_MATCH_STATS,
    PLAYER_SEASON_STATS,
    RUNS,
    MatchChange,
    Warehouse,
)


def upsert_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the pending exports and return the stored matches with their change type."""
    dataset = Dataset(spark, folder)
    warehouse = create_copied_warehouse(dataset)
    merge.upsert_matches(warehouse, dataset.exports)
    change_types_df = (
        dataset.exports.select("match_id")
        .distinct()
        .join(
            dataset.headers.selectExpr("match_id", "true AS was_stored"),
            "match_id",
            "left",
        )
        .selectExpr("match_id", "IF(was_stored, 'replaced', 'inserted') AS change")
    )
    return (
        status.match_inventory(warehouse)
        .where("n_headers > 0")
        .join(change_types_df, "match_id", "left")
        .selectExpr(
            "match_id",
            "coalesce(change, 'kept') AS change",
            *("competition", "season", "score_home", "score_away", "corrected"),
            *("n_players", "n_events", "minutes", "xg"),
        )
    )


def delete_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Delete matches whose source files are missing and return the remaining row counts per previously owned match."""
    dataset = Dataset(spark, folder)
    warehouse = create_copied_warehouse(dataset, MANIFEST)

    def read_owned_match_ids() -> DataFrame:
        return warehouse.read(MANIFEST).where("is_owner").select("match_id").distinct()

    owned_before_df = read_owned_match_ids()
    merge.delete_vanished_matches(warehouse, dataset.storage_listing)
    return (
        owned_before_df.join(
            read_owned_match_ids().selectExpr("match_id", "true AS remains"),
            "match_id",
            "left",
        )
        .join(audits.count_stored_rows(warehouse.match_tables), "match_id", "left")
        .select(
            "match_id",
            *named_columns(removed="remains IS NULL"),
            *coalesce_to_zero("n_headers", "n_players", "n_events"),
        )
    )


def correction_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Diff each pending re-export against its stored match."""
    dataset = Dataset(spark, folder)
    return corrections.diff_corrections(dataset.match_tables, dataset.exports)


def export_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Compare digests to detect which of the three match tables each match's latest pending export would change."""
    dataset = Dataset(spark, folder)
    latest_exports_df = materialize(
        corrections.get_latest_exports(dataset.exports), "exports"
    )
    return digests.detect_changed_tables(
        dataset.match_tables, flatten(latest_exports_df)
    )


def bucketed_match_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket the match tables, upsert the pending exports and return the rebuilt per-match metrics."""
    dataset = Dataset(spark, folder)
    warehouse = create_attached_warehouse(dataset)
    bucket_matches(warehouse)
    merge.upsert_matches(warehouse, dataset.exports)
    rebuild_metrics(warehouse)
    return warehouse.read(PLAYER_MATCH_STATS)


def rebuilt_metric_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild both metric tables and return control totals computed from the written data."""
    warehouse = create_attached_warehouse(Dataset(spark, folder))
    rebuild_metrics(warehouse)
    return status.metric_totals(warehouse)


def partial_metric_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the season metrics after an upsert and incremental refresh; ``touched`` flags the recomputed rows."""
    dataset = Dataset(spark, folder)
    warehouse = create_attached_warehouse(dataset)
    rebuild_metrics(warehouse)
    change = merge.upsert_matches(warehouse, dataset.exports)
    if change is None:
        return warehouse.read(PLAYER_SEASON_STATS).selectExpr("*", "false AS touched")
    affected_df = update_metrics(warehouse, change).selectExpr("*", "true AS touched")
    return (
        warehouse.read(PLAYER_SEASON_STATS)
        .join(affected_df, PLAYER_SEASON_COLUMNS, "left")
        .fillna({"touched": False})
    )


def metric_refresh_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Execute five maintenance runs and report whether each refreshed the metrics, with the resulting table totals.

    The runs are: the initial build, a no-op, a delete, an upsert with the refresh skipped, and a forced refresh.
    """
    dataset = Dataset(spark, folder)
    warehouse = create_attached_warehouse(dataset, MANIFEST)

    def refresh_and_snapshot(
        run_no: int, policy: Metrics, change: MatchChange | None = None
    ) -> list[DataFrame]:
        run_columns = named_columns(
            run_no=str(run_no), rebuilt=str(refresh_metrics(warehouse, policy, change))
        )
        return [
            spark.range(1).select(*run_columns),
            warehouse.read(PLAYER_MATCH_STATS).select(*run_columns, "match_id"),
            warehouse.read(PLAYER_SEASON_STATS).select(*run_columns, "goals"),
        ]

    snapshots = [
        *refresh_and_snapshot(1, Metrics.IF_STALE),
        *refresh_and_snapshot(2, Metrics.IF_STALE),
        *refresh_and_snapshot(
            3,
            Metrics.IF_STALE,
            merge.delete_vanished_matches(warehouse, dataset.storage_listing),
        ),
        *refresh_and_snapshot(
            4, Metrics.SKIP, merge.upsert_matches(warehouse, dataset.exports)
        ),
        *refresh_and_snapshot(5, Metrics.FORCE),
    ]
    aggregates = named_columns(
        match_rows="count(match_id)",
        season_rows="count(goals)",
        goals="coalesce(sum(goals), 0)",
    )
    return union_by_name(snapshots).groupBy("run_no", "rebuilt").agg(*aggregates)


def purged_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each match's outcome and row counts across all Parquet files on disk after a delete, upsert and purge."""
    dataset = Dataset(spark, folder)
    warehouse = create_copied_warehouse(dataset, MANIFEST)
    rebuild_metrics(warehouse)
    refresh_metrics(
        warehouse,
        change=merge.delete_vanished_matches(warehouse, dataset.storage_listing),
    )
    refresh_metrics(warehouse, change=merge.upsert_matches(warehouse, dataset.exports))
    purge(warehouse)

    table_specs = dict(
        zip(("disk_headers", "disk_players", "disk_events"), MATCH_TABLES),
        disk_stats=PLAYER_MATCH_STATS,
    )
    reader = spark.read.schema(schemas.MATCH_KEY).option("recursiveFileLookup", True)
    labeled_dfs = [
        *(
            (name, reader.parquet(without_wildcards(f"{warehouse.root}/{spec.name}")))
            for name, spec in table_specs.items()
        ),
        *(("given", df) for df in dataset.match_tables),
        ("merged", dataset.exports),
        (
            "deleted",
            find_matches_missing_from_source(dataset.manifest, dataset.storage_listing),
        ),
    ]
    outcome_expr = "CASE WHEN any(kind = 'merged') THEN 'merged' WHEN any(kind = 'deleted') THEN 'deleted' ELSE 'kept' END"
    by_match = union_by_name(
        df.select("match_id", *literal_columns(kind=kind)) for kind, df in labeled_dfs
    ).groupBy("match_id")
    count_exprs = {name: f"count_if(kind = '{name}')" for name in table_specs}
    return (
        by_match.agg(
            *named_columns(
                fate=outcome_expr, **count_exprs, stored="any(kind != 'deleted')"
            )
        )
        .where("stored")
        .drop("stored")
    )


def metric_audits(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile both metric tables against a full rebuild after an upsert, and again after an incremental refresh."""
    dataset = Dataset(spark, folder)
    warehouse = create_attached_warehouse(dataset)
    rebuild_metrics(warehouse)
    change = merge.upsert_matches(warehouse, dataset.exports)
    stale_checks_df = audit.audit_metrics(spark, warehouse.root).checks
    refresh_metrics(warehouse, change=change)
    refreshed_checks_df = audit.audit_metrics(spark, warehouse.root).checks
    return stale_checks_df.selectExpr("'stale' AS stage", "*").union(
        refreshed_checks_df.selectExpr("'refreshed'", "*")
    )


def repaired_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the tables and return each match's retained row counts, quarantine counts by reason and metric totals."""
    warehouse = create_attached_warehouse(Dataset(spark, folder))
    repair.repair_tables(warehouse)
    headers, rosters, events = warehouse.match_tables
    fact_dfs = [
        headers.select("match_id"),
        rosters.selectExpr("match_id", "'n_players' AS kind"),
        events.selectExpr("match_id", "'n_events' AS kind"),
        warehouse.read(repair.QUARANTINED_ROWS).selectExpr(
            "match_id", "reason AS kind"
        ),
        warehouse.read(PLAYER_MATCH_STATS).select("match_id", "goals", "passes"),
    ]
    count_exprs = {
        kind: f"count_if(kind = '{kind}')"
        for kind in ("n_players", "n_events", *repair.QUARANTINE_REASONS)
    }
    sum_exprs = {
        f"player_{metric}": f"coalesce(sum({metric}), 0)"
        for metric in ("goals", "passes")
    }
    return (
        union_by_name(fact_dfs)
        .groupBy("match_id")
        .agg(*named_columns(**count_exprs, **sum_exprs))
    )


def compact_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Write a compacted copy of the match tables and count rows, matches and files per table, competition and season."""
    return compaction.compact(
        Dataset(spark, folder).match_tables, new_scratch_path(spark, "compacted")
    )


def audit_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Check every load invariant against the stored tables and their manifest."""
    return audit.audit_warehouse(
        spark, create_attached_warehouse(Dataset(spark, folder), MANIFEST).root
    ).checks


def audit_duplicate_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored matches with duplicate or missing event IDs."""
    return audits.find_duplicate_event_ids(Dataset(spark, folder).events)


def audit_manifest_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the matches for which the manifest and the stored tables are inconsistent."""
    dataset = Dataset(spark, folder)
    return audits.find_manifest_mismatches(dataset.match_tables, dataset.manifest)


def audit_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned rows that reference a missing match, team or player and are silently excluded from the metrics."""
    return audits.find_broken_references(Dataset(spark, folder).match_tables)


def warehouse_status(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the warehouse contents and the last load time."""
    return status.warehouse_status(
        create_attached_warehouse(Dataset(spark, folder), MANIFEST, RUNS)
    )


def create_attached_warehouse(
    dataset: Dataset, *metadata_tables: TableSpec
) -> Warehouse:
    return Warehouse.attached_to(
        dataset, new_scratch_path(dataset.spark, "warehouse"), *metadata_tables
    )


def create_copied_warehouse(dataset: Dataset, *metadata_tables: TableSpec) -> Warehouse:
    return Warehouse.copied_from(
        dataset, new_scratch_path(dataset.spark, "warehouse"), *metadata_tables
    )
