"""Streaming jobs over a live feed of match events."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from pitchledger.distributed.skew import deduplicate_stream
from pitchledger.functions.events import CLOCK_SECOND, EVENT_TOTALS, IS_GOAL
from pitchledger.functions.expressions import named_columns, with_columns
from pitchledger.operators.metrics import count_player_events
from pitchledger.schemas import BOOLEAN, DOUBLE, LONG, MATCH_KEY, struct
from pitchledger.sources.store import TableSpec, TableStore
from pitchledger.streaming.sink import into_store

LIVE_PLAYER_STATS = TableSpec(
    "player_figures",
    struct(
        MATCH_KEY,
        player_id=LONG,
        **{metric: DOUBLE if metric == "xg" else LONG for metric in EVENT_TOTALS},
    ),
    ("match_id", "player_id"),
)
LIVE_SCORES = TableSpec(
    "live_scores",
    struct(
        MATCH_KEY, home_goals=LONG, away_goals=LONG, last_second=LONG, agrees=BOOLEAN
    ),
    MATCH_KEY.names,
)


def track_player_figures(events: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain ``LIVE_PLAYER_STATS``. Each micro-batch upserts only the players with events in that batch."""
    return into_store(
        count_player_events(events),
        store,
        "player_figures",
        partial(store.upsert, LIVE_PLAYER_STATS),
    )


def track_live_scores(
    events: DataFrame, headers: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Maintain ``LIVE_SCORES`` from a feed that contains duplicates, and compare them with the declared scores.

    Duplicates cannot change the maximum clock value, so deduplication state is kept only for goals, not every event.
    """
    valid_events = events.where("match_id IS NOT NULL AND event_id IS NOT NULL")
    goal_key = ["match_id", "event_id", "team_id"]
    goals = (
        deduplicate_stream(valid_events.where(IS_GOAL).select(*goal_key), goal_key)
        .join(headers, "match_id")
        .selectExpr(
            "match_id",
            "team_id = home_team_id AS for_home",
            "team_id = away_team_id AS for_away",
        )
    )
    running_scores = (
        valid_events.selectExpr("match_id", f"{CLOCK_SECOND} AS clock")
        .unionByName(goals, allowMissingColumns=True)
        .groupBy("match_id")
        .agg(
            *named_columns(
                home_goals="count_if(for_home)",
                away_goals="count_if(for_away)",
                last_second="max(clock)",
            )
        )
    )

    def upsert_scores(batch_df: DataFrame) -> None:
        scores_match = "home_goals = score_home AND away_goals = score_away"
        store.upsert(
            LIVE_SCORES,
            with_columns(batch_df.join(headers, "match_id"), agrees=scores_match),
        )

    return into_store(running_scores, store, "live_scores", upsert_scores)
