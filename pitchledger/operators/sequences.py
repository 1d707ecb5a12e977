"""What follows what within a match: receptions, chances created and possession chains.

All of it looks at on-ball events (passes, shots and dribbles) in play order.
"""

from pyspark.sql import DataFrame

from pitchledger.distributed.ordered import OrderedGroups
from pitchledger.functions.events import (
    CLOCK_SECOND,
    FINAL_THIRD_START,
    IS_ON_BALL,
    IS_PASS,
    PLAY_ORDER,
)
from pitchledger.functions.expressions import named_columns, sum_columns, with_columns
from pitchledger.functions.fixed_point import to_decimal, from_decimal
from pitchledger.operators.metrics import PLAYER_SEASON_COLUMNS

PROGRESSIVE_GAIN = 10

_IS_PASS_RECEIVED = (
    "outcome = 'complete' AND next_team_id = team_id AND next_player_id = recipient_id"
)


def with_next_on_ball(events: DataFrame, *columns: str) -> DataFrame:
    """On-ball events, each with ``next_<column>`` from the following one of its match."""
    return (
        _group_on_ball_events(events)
        .with_adjacent(**{f"next_{column}": f"lead({column})" for column in columns})
        .rows
    )


def count_progressive_passes(headers: DataFrame, events: DataFrame) -> DataFrame:
    """Per player season, passes that were received, gained ground or reached the final third.

    Events carry no end point, so a pass ends where its recipient next plays the ball.
    """
    passes = with_next_on_ball(events, "team_id", "player_id", "x").where(IS_PASS)
    in_final_third = f"x > {FINAL_THIRD_START}"
    # Decimals are slow, and only a gain right at the limit needs them.
    surplus = f"next_x - x - {PROGRESSIVE_GAIN}"
    exact_gain = f"{to_decimal('next_x')} - {to_decimal('x')}"
    gains_ground = (
        f"IF(abs({surplus}) > 1e-9, {surplus} > 0, {exact_gain} >= {PROGRESSIVE_GAIN})"
    )
    return _aggregate_per_player_season(
        headers,
        passes,
        passes="count(*)",
        received=f"count_if({_IS_PASS_RECEIVED})",
        progressive=f"count_if({_IS_PASS_RECEIVED} AND {gains_ground})",
        into_final_third=f"count_if({_IS_PASS_RECEIVED} AND NOT {in_final_third} AND next_x > {FINAL_THIRD_START})",
        final_third_passes=f"count_if({in_final_third})",
        final_third_completed=f"count_if({in_final_third} AND outcome = 'complete')",
    )


def compute_chance_creation(headers: DataFrame, events: DataFrame) -> DataFrame:
    """Per player season, passes whose recipient shot next, and the goals and expected goals they set up."""
    key_passes = with_next_on_ball(
        events, "team_id", "player_id", "type", "outcome", "xg"
    ).where(
        f"{IS_PASS} AND {_IS_PASS_RECEIVED} AND recipient_id != player_id AND next_type = 'shot'"
    )
    created = _aggregate_per_player_season(
        headers,
        key_passes,
        key_passes="count(*)",
        assists="count_if(next_outcome = 'goal')",
        xa=f"sum({to_decimal('next_xg')})",
    )
    return with_columns(created, xa=from_decimal("xa"))


def build_possession_chains(events: DataFrame) -> DataFrame:
    """Unbroken spells of one team on the ball. A shot, an incomplete action or the other team ends one."""
    releases_ball = "type = 'shot' OR outcome <=> 'incomplete'"
    # Endings are aggregated as numbers, which keeps the aggregation hashed rather than sorted.
    ending_no = "CASE WHEN outcome = 'goal' THEN 1 WHEN type = 'shot' THEN 2 WHEN outcome = 'incomplete' THEN 3 ELSE 4 END"
    chains = (
        _group_on_ball_events(events)
        .with_adjacent(holder=f"lag(IF({releases_ball}, NULL, team_id))")
        .with_running_totals(chain_no="IF(holder <=> team_id, 0, 1)", event_no="1")
        .rows.groupBy("match_id", "chain_no", "team_id")
        .agg(
            *named_columns(
                n_events="count(*)",
                passes=f"count_if({IS_PASS})",
                players="count(DISTINCT player_id)",
                start_second=f"min({CLOCK_SECOND})",
                end_second=f"max({CLOCK_SECOND})",
                start_x="min_by(x, event_no)",
                end_x="max_by(x, event_no)",
                ending=f"elt(max_by({ending_no}, event_no), 'goal', 'shot', 'lost', 'other')",
            )
        )
    )
    return with_columns(chains, chain_no="CAST(chain_no AS INT)")


def _group_on_ball_events(events: DataFrame) -> OrderedGroups:
    return OrderedGroups.of(
        events.where(f"{IS_ON_BALL} AND match_id IS NOT NULL"), ["match_id"], PLAY_ORDER
    )


def _aggregate_per_player_season(
    headers: DataFrame, events: DataFrame, /, **totals: str
) -> DataFrame:
    """Add up event aggregates per player season, reducing each match before it meets its header."""
    per_match = events.groupBy("match_id", "player_id").agg(*named_columns(**totals))
    return (
        per_match.join(headers, "match_id")
        .groupBy(*PLAYER_SEASON_COLUMNS)
        .agg(*sum_columns(*totals))
    )
