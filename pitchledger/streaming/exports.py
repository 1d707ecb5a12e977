"""Streaming jobs over exports: validated full matches that may arrive duplicated, late or out of order."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import window
from pyspark.sql.streaming import DataStreamWriter

from pitchledger.distributed.scratch import ScratchSpace, run_concurrently
from pitchledger.distributed.skew import deduplicate_stream
from pitchledger.functions.expressions import (
    named_columns,
    coalesce_to_zero,
    sum_columns,
    with_columns,
)
from pitchledger.functions.fixed_point import from_decimal
from pitchledger.jobs.merge import put_in_force
from pitchledger.operators.corrections import get_latest_exports
from pitchledger.operators.flatten import flatten
from pitchledger.operators.metrics import (
    PLAYER_SEASON_COLUMNS,
    count_player_events_exact,
    get_roster_entries,
)
from pitchledger.operators.quality import find_match_warnings
from pitchledger.schemas import (
    DECIMAL,
    LONG,
    MATCH_KEY,
    PLAYER_SEASON_KEY,
    STRING,
    TIMESTAMP,
    struct,
)
from pitchledger.sources.store import TableSpec, TableStore
from pitchledger.sources.warehouse import CURRENT_EXPORTS, Warehouse
from pitchledger.streaming.sink import into_store

LATE_AFTER_HOURS = 24

# Expected goals are stored as decimals so that retracting a match leaves no floating-point error.
_TOTALS_SCHEMA = struct(
    matches_played=LONG, minutes=LONG, shots=LONG, goals=LONG, passes=LONG, xg=DECIMAL
)

CONTRIBUTIONS = TableSpec(
    "contributions",
    struct(MATCH_KEY, PLAYER_SEASON_KEY, _TOTALS_SCHEMA),
    MATCH_KEY.names,
)
SEASON_TOTALS = TableSpec(
    "season_totals", struct(PLAYER_SEASON_KEY, _TOTALS_SCHEMA), PLAYER_SEASON_COLUMNS
)
EXPORT_WARNINGS = TableSpec(
    "export_warnings", struct(export_id=LONG, code=STRING, match_id=LONG, detail=STRING)
)
EXPORT_ACTIVITY = TableSpec(
    "export_activity",
    struct(
        period_start=TIMESTAMP,
        competition=STRING,
        exports=LONG,
        corrections=LONG,
        late_exports=LONG,
        n_events=LONG,
    ),
    ("period_start", "competition"),
)


def merge_exports(exports: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert matches from incoming exports, ignoring any export older than the match's current one."""
    merge = partial(put_in_force, warehouse)
    return into_store(
        exports,
        warehouse,
        "merge_exports",
        partial(_apply_newer_exports, warehouse, merge),
    )


def track_season_totals(exports: DataFrame, store: TableStore) -> DataStreamWriter:
    """Update ``SEASON_TOTALS`` incrementally, adding newer exports' contributions and retracting superseded ones."""

    def update_totals(newer_exports: DataFrame) -> None:
        superseded = store.read(CONTRIBUTIONS).join(
            newer_exports, "match_id", "left_semi"
        )
        added = store.upsert(CONTRIBUTIONS, _compute_contributions(newer_exports)).rows
        deltas = added.unionByName(
            with_columns(
                superseded, **{column: f"-{column}" for column in _TOTALS_SCHEMA.names}
            )
        )
        affected_keys = store.store_keys(
            deltas.select(*PLAYER_SEASON_COLUMNS).distinct()
        )
        totals = (
            store.read(SEASON_TOTALS)
            .join(affected_keys.rows, PLAYER_SEASON_COLUMNS, "left_semi")
            .unionByName(deltas.drop("match_id"))
            .groupBy(*PLAYER_SEASON_COLUMNS)
            .agg(*sum_columns(*_TOTALS_SCHEMA.names))
        )
        store.append(SEASON_TOTALS, totals.where("matches_played > 0"), affected_keys)

    def apply(newer_exports: DataFrame) -> None:
        run_concurrently(
            store.spark,
            partial(update_totals, newer_exports),
            partial(store.upsert, CURRENT_EXPORTS, newer_exports),
        )

    return into_store(
        exports, store, "season_totals", partial(_apply_newer_exports, store, apply)
    )


def read_season_totals(store: TableStore) -> DataFrame:
    """Read the totals maintained by ``track_season_totals``."""
    return with_columns(store.read(SEASON_TOTALS), xg=from_decimal("xg"))


def raise_warnings(exports: DataFrame, store: TableStore) -> DataStreamWriter:
    """Append deduplicated quality warnings to ``EXPORT_WARNINGS``. Exports without warnings add no streaming state."""
    warnings = deduplicate_stream(
        find_match_warnings(exports, "export_id"), ["export_id", "code"]
    )
    return into_store(
        warnings, store, "export_warnings", partial(store.append, EXPORT_WARNINGS)
    )


def track_activity(exports: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain ``EXPORT_ACTIVITY``: counts per competition in seven-day sliding windows starting each UTC midnight."""
    late_expr = f"unix_micros(received_at) - unix_micros(exported_at) > {LATE_AFTER_HOURS * 3600 * 10**6} AS late"
    export_metadata = exports.selectExpr(
        "export_id",
        "exported_at",
        "competition",
        "corrected",
        late_expr,
        "size(events) AS n_events",
    )
    count_columns = named_columns(
        exports="count(*)",
        corrections="count_if(corrected)",
        late_exports="count_if(late)",
    )
    activity = (
        deduplicate_stream(export_metadata, ["export_id"])
        .groupBy(window("exported_at", "7 days", "1 day"), "competition")
        .agg(*count_columns, *sum_columns("n_events"))
        .selectExpr("window.start AS period_start", "*")
    )
    return into_store(
        activity, store, "export_activity", partial(store.upsert, EXPORT_ACTIVITY)
    )


def _apply_newer_exports(
    store: TableStore, apply: Callable[[DataFrame], object], increment: DataFrame
) -> None:
    """Call ``apply`` with the micro-batch's latest export per match, if any are new or supersede the current one."""
    current_exports = store.read(CURRENT_EXPORTS).withColumnRenamed(
        "export_id", "in_force"
    )
    candidates = get_latest_exports(increment).join(current_exports, "match_id", "left")
    with ScratchSpace(store.spark, "newer-exports") as scratch:
        newer_exports, count = scratch.keep_and_count(
            candidates.where("in_force IS NULL OR export_id > in_force")
        )
        if count:
            apply(newer_exports)


def _compute_contributions(exports: DataFrame) -> DataFrame:
    """Compute each rostered player's contribution to their season totals, per export."""
    headers, rosters, events = flatten(exports)
    entries = get_roster_entries(headers, rosters).select(
        "match_id",
        *PLAYER_SEASON_COLUMNS,
        *named_columns(matches_played="1"),
        "minutes",
    )
    entries_with_counts = entries.join(
        count_player_events_exact(events), ["match_id", "player_id"], "left"
    )
    return entries_with_counts.select(
        *entries.columns, *coalesce_to_zero("shots", "goals", "passes", "xg")
    )
