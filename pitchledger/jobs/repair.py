"""Repair audit failures by quarantining invalid rows instead of discarding them."""

from pyspark.sql import DataFrame

from pitchledger import schemas
from pitchledger.distributed.scratch import ScratchSpace, run_concurrently
from pitchledger.functions.expressions import literal_columns, union_by_name
from pitchledger.jobs.audit import AuditError, audit_warehouse
from pitchledger.jobs.bucketing import bucket_matches
from pitchledger.jobs.metrics import refresh_metrics
from pitchledger.operators.extra_fields import pack_extras
from pitchledger.operators.repairs import (
    flag_invalid_event_rows,
    flag_invalid_roster_rows,
)
from pitchledger.sources.store import TableSpec
from pitchledger.sources.warehouse import EVENTS, MATCH_TABLES, PLAYERS, Warehouse

QUARANTINE_REASONS = ("null_required", "no_header", "exact_copy", "id_conflict")

# Each row is stored as a struct in the column named after its source table, with its extra fields serialized as JSON.
QUARANTINED_ROWS = TableSpec(
    "quarantined_rows",
    schemas.struct(
        schemas.MATCH_KEY,
        table_name=schemas.STRING,
        reason=schemas.STRING,
        players=schemas.ROSTERS,
        events=schemas.EVENTS,
        extra_fields=schemas.STRING,
    ),
)

_REPAIRABLE_CHECKS = {"duplicate_event_id", "null_events", "null_players"}


def repair_tables(warehouse: Warehouse) -> int:
    """Move duplicate, null-key and orphaned rows to ``QUARANTINED_ROWS``, refresh the metrics, and return the row count.

    The source tables and the quarantine table are updated atomically, and bucketed tables stay bucketed. A final audit
    verifies that no such rows remain.
    """
    with ScratchSpace(warehouse.spark, "repair") as scratch, warehouse.transaction():
        headers, rosters, events = (
            pack_extras(warehouse.read(t), warehouse.extra_fields_of(t))
            for t in MATCH_TABLES
        )
        flagged_dfs = {
            PLAYERS: flag_invalid_roster_rows(headers, rosters),
            EVENTS: flag_invalid_event_rows(headers, events, scratch),
        }
        quarantine_df = union_by_name(
            _build_quarantine_rows(table, df) for table, df in flagged_dfs.items()
        )
        count_exprs = {
            table.name: f"count_if(table_name = '{table.name}')"
            for table in flagged_dfs
        }
        quarantined_counts = warehouse.append(
            QUARANTINED_ROWS, quarantine_df, **count_exprs
        ).measured
        if repaired_dfs := {
            table: df.where("reason IS NULL")
            for table, df in flagged_dfs.items()
            if quarantined_counts[table.name]
        }:
            if warehouse.bucket_count:
                bucket_matches(warehouse, warehouse.bucket_count, repaired_dfs)
            else:
                warehouse.rewrite(repaired_dfs)
            warehouse.count_revision()
    _, audit = run_concurrently(
        warehouse.spark,
        lambda: refresh_metrics(warehouse),
        lambda: audit_warehouse(warehouse.spark, warehouse.root),
    )
    if failed_checks := _REPAIRABLE_CHECKS.intersection(audit.failed):
        raise AuditError(
            f"checks that still fail after the repair: {', '.join(sorted(failed_checks))}"
        )
    return sum(quarantined_counts.values())


def _build_quarantine_rows(table: TableSpec, flagged_df: DataFrame) -> DataFrame:
    row_struct_expr = f"struct({', '.join(table.schema.names)}) AS {table.name}"
    extras_expr = (
        f"to_json({schemas.EXTRAS_COLUMN})"
        if schemas.EXTRAS_COLUMN in flagged_df.columns
        else "string(NULL)"
    )
    invalid_df = flagged_df.where("reason IS NOT NULL").selectExpr(
        "match_id", "reason", row_struct_expr, f"{extras_expr} AS extra_fields"
    )
    return invalid_df.select("*", *literal_columns(table_name=table.name))
