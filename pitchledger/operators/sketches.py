"""Approximate distinct counts of active players, using sketches that can be stored and merged.

Theta sketches are used rather than HyperLogLog because their merged estimate depends only on the set of
players, not on row order, and is exact for groups below the sketch's capacity.
"""

from pyspark.sql import DataFrame

from pitchledger.functions.expressions import named_columns, sum_columns

# A sketch retains about 2^14 hashes (at most 256 KB), for a standard error of 0.8%.
SKETCH_BITS = 14


def build_monthly_player_sketches(headers: DataFrame, events: DataFrame) -> DataFrame:
    """Return the event count and a theta sketch of player ids per competition, season and month."""
    player_event_counts = events.groupBy("match_id", "player_id").agg(
        *named_columns(n_events="count(*)")
    )
    return (
        player_event_counts.join(headers, "match_id")
        .groupBy(
            "competition", "season", *named_columns(match_month="left(match_date, 7)")
        )
        .agg(
            *sum_columns("n_events"),
            *named_columns(sketch=f"theta_sketch_agg(player_id, {SKETCH_BITS})"),
        )
    )


def estimate_distinct_players(sketches: DataFrame) -> DataFrame:
    """Roll up sketches into event counts and estimated distinct players per season, per competition and overall."""
    return (
        sketches.rollup("competition", "season")
        .agg(
            *sum_columns("n_events"),
            *named_columns(
                level="CASE grouping_id() WHEN 0 THEN 'season' WHEN 1 THEN 'competition' ELSE 'all' END",
                players=f"theta_sketch_estimate(theta_union_agg(sketch, {SKETCH_BITS}))",
            ),
        )
        .select("level", "competition", "season", "n_events", "players")
    )
