"""Keep the two player metric tables in sync with the match tables."""

from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from pitchledger.distributed.scratch import run_concurrently
from pitchledger.distributed.sizing import MAX_BROADCAST_ROWS, estimated_bytes
from pitchledger.functions.expressions import union_by_name
from pitchledger.operators.metrics import (
    PLAYER_SEASON_COLUMNS,
    player_match_stats,
    player_season_stats,
    get_roster_entries,
)
from pitchledger.session import with_settings
from pitchledger.sources.buckets import COLOCATED_JOIN_CONF
from pitchledger.sources.store import StoredKeySet
from pitchledger.sources.warehouse import (
    METRIC_PARTITIONS,
    METRIC_TABLES,
    PLAYER_MATCH_STATS,
    PLAYER_SEASON_STATS,
    MatchChange,
    Warehouse,
)

# Large warehouses sub-partition each season into competition groups, one group per this many bytes of roster data.
ROSTER_BYTES_PER_GROUP = 64 * 2**20
MAX_COMPETITION_GROUPS = 128

# Warehouse property holding the match table revision that the metric tables were computed from.
_METRICS_REVISION_KEY = "metrics_revision"
_MATCH_LEVEL_TABLES = (PLAYER_MATCH_STATS, METRIC_PARTITIONS)


class Metrics(StrEnum):
    """Controls when a run refreshes the metric tables."""

    IF_STALE = "if-stale"
    SKIP = "skip"
    FORCE = "force"


def refresh_metrics(
    warehouse: Warehouse,
    policy: Metrics = Metrics.IF_STALE,
    change: MatchChange | None = None,
) -> bool:
    """Refresh the metric tables if they are missing or stale, or if forced. Return whether a refresh ran.

    If ``change`` is the only unapplied change, only the affected rows are recomputed.
    """
    if policy == Metrics.SKIP:
        return False
    can_reuse = policy != Metrics.FORCE and all(
        map(warehouse.is_intact, (*METRIC_TABLES, METRIC_PARTITIONS))
    )
    metrics_revision = (
        warehouse.properties.get(_METRICS_REVISION_KEY) if can_reuse else None
    )
    if metrics_revision == warehouse.revision:
        return False
    if (
        change
        and change.revision == warehouse.revision
        and metrics_revision == change.revision - 1
    ):
        update_metrics(warehouse, change)
    else:
        rebuild_metrics(warehouse)
    return True


def rebuild_metrics(warehouse: Warehouse) -> dict[str, int]:
    """Recompute both metric tables from the match tables, overwrite them atomically, and return their row counts.

    For bucketed matches, per-match metrics are computed without a shuffle, regardless of table size.
    """
    with warehouse.transaction():
        slices = warehouse.match_slices
        num_groups = (
            sum(estimated_bytes(tables.rosters) for tables in slices)
            // ROSTER_BYTES_PER_GROUP
        )
        warehouse.properties["competition_groups"] = min(
            num_groups + 1, MAX_COMPETITION_GROUPS
        )
        match_stats = union_by_name(player_match_stats(*tables) for tables in slices)
        partitions = warehouse.with_season_folder(
            union_by_name(tables.headers for tables in slices)
        )
        with with_settings(
            warehouse.spark, COLOCATED_JOIN_CONF if warehouse.bucket_count else {}
        ):
            match_result, _ = run_concurrently(
                warehouse.spark,
                partial(
                    warehouse.overwrite, PLAYER_MATCH_STATS, match_stats, n="count(*)"
                ),
                partial(warehouse.overwrite, METRIC_PARTITIONS, partitions),
            )
        season_result = warehouse.overwrite(
            PLAYER_SEASON_STATS, player_season_stats(match_result.rows), n="count(*)"
        )
        warehouse.properties[_METRICS_REVISION_KEY] = warehouse.revision
    return {
        PLAYER_MATCH_STATS.name: match_result.measured["n"],
        PLAYER_SEASON_STATS.name: season_result.measured["n"],
    }


def update_metrics(warehouse: Warehouse, change: MatchChange) -> DataFrame:
    """Incrementally apply one change to the metric tables and return the affected player-season keys.

    The tables must have been up to date before the change. Match metrics are computed from the change's own rows,
    so no other stored events are read. Reads of the stored match metrics are pruned to the season partitions that
    the changed matches move out of or into.
    """
    if warehouse.properties.get(
        _METRICS_REVISION_KEY
    ) != change.revision - 1 or not warehouse.has(METRIC_PARTITIONS):
        raise ValueError(
            "the metric tables were not current before this change; rebuild them instead"
        )
    with warehouse.transaction():
        changed_ids = change.dropped.rows
        if change.added is None:
            new_season_dfs = []
            write_tasks = [
                partial(warehouse.delete, table, change.dropped)
                for table in _MATCH_LEVEL_TABLES
            ]
        else:
            added = change.added.core()
            # A match whose stored rows were lost is added without being dropped, and may still have metrics.
            changed_ids = changed_ids.union(added.headers.select("match_id"))
            new_season_dfs = [get_roster_entries(added.headers, added.rosters)]
            new_rows = (
                player_match_stats(*added),
                warehouse.with_season_folder(added.headers),
            )
            write_tasks = [
                partial(
                    warehouse.replace,
                    changed_ids,
                    list(zip(_MATCH_LEVEL_TABLES, new_rows)),
                )
            ]
        previous_partitions = warehouse.read(METRIC_PARTITIONS).join(
            changed_ids, "match_id", "left_semi"
        )
        previous_stats = warehouse.match_stats_in(previous_partitions).join(
            changed_ids, "match_id", "left_semi"
        )
        season_keys = union_by_name(
            df.select(*PLAYER_SEASON_COLUMNS)
            for df in [previous_stats, *new_season_dfs]
        ).distinct()
        affected_keys, *_ = run_concurrently(
            warehouse.spark, partial(warehouse.store_keys, season_keys), *write_tasks
        )

        match_stats = warehouse.match_stats_in(
            warehouse.with_season_folder(affected_keys.rows)
        )
        warehouse.append(
            PLAYER_SEASON_STATS,
            _compute_season_stats(affected_keys, match_stats),
            affected_keys,
        )
        warehouse.properties[_METRICS_REVISION_KEY] = change.revision
    return affected_keys.rows


def _compute_season_stats(
    season_keys: StoredKeySet, match_stats: DataFrame
) -> DataFrame:
    """Compute season metrics for the given player-season keys.

    A small key set is broadcast and applied before aggregating, a large one after, so only aggregates are shuffled.
    """
    if season_keys.size <= MAX_BROADCAST_ROWS:
        return player_season_stats(
            match_stats.join(
                broadcast(season_keys.rows), PLAYER_SEASON_COLUMNS, "left_semi"
            )
        )
    return player_season_stats(match_stats).join(
        season_keys.rows, PLAYER_SEASON_COLUMNS, "left_semi"
    )
