"""Small serving tables that let dashboards and websites avoid scanning events. Each write is a full overwrite."""

from pyspark.sql import DataFrame

from pitchledger.distributed.scratch import ScratchSpace
from pitchledger.operators.competitions import dashboard_rollup
from pitchledger.operators.directory import build_player_directory
from pitchledger.operators.sketches import build_monthly_player_sketches
from pitchledger.schemas import BINARY, DOUBLE, LONG, STRING, struct
from pitchledger.sources.store import TableSpec, TableStore

DASHBOARD = TableSpec(
    "dashboard",
    struct(
        level=STRING,
        competition=STRING,
        season=STRING,
        team_id=LONG,
        matches=LONG,
        players=LONG,
        minutes=LONG,
        goals=LONG,
        shots=LONG,
        xg=DOUBLE,
        pass_completion_pct=DOUBLE,
    ),
)
PLAYER_SKETCHES = TableSpec(
    "player_sketches",
    struct(
        competition=STRING,
        season=STRING,
        match_month=STRING,
        n_events=LONG,
        sketch=BINARY,
    ),
)
PLAYER_DIRECTORY = TableSpec(
    "player_directory",
    struct(
        player_id=LONG,
        name=STRING,
        search_key=STRING,
        matches=LONG,
        first_date=STRING,
        last_date=STRING,
        current_name=STRING,
        current_team_id=LONG,
        namesakes=LONG,
    ),
    order=("search_key", "player_id"),
)


def publish_dashboard(store: TableStore, match_stats: DataFrame) -> DataFrame:
    """Write player metrics rolled up by team, season and competition, and return the stored table."""
    with store.transaction():
        return store.overwrite(DASHBOARD, dashboard_rollup(match_stats)).rows


def publish_player_sketches(
    store: TableStore, headers: DataFrame, events: DataFrame
) -> DataFrame:
    """Write one sketch of active players per competition, season and month, and return the stored table."""
    with store.transaction():
        return store.overwrite(
            PLAYER_SKETCHES, build_monthly_player_sketches(headers, events)
        ).rows


def publish_player_directory(
    store: TableStore, headers: DataFrame, rosters: DataFrame
) -> DataFrame:
    """Write all player names, range-partitioned by search key so lookups can skip files, and return the stored table."""
    with ScratchSpace(store.spark, "directory") as scratch, store.transaction():
        directory_df = build_player_directory(
            headers, rosters, scratch
        ).repartitionByRange(*PLAYER_DIRECTORY.order)
        return store.overwrite(PLAYER_DIRECTORY, directory_df).rows
