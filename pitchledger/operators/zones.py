"""Heat maps, expected threat (xT) and action values on a 10x10 grid of pitch zones."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitchledger.distributed.scratch import ScratchSpace
from pitchledger.functions.events import (
    EVENT_TOTALS,
    IS_SUCCESS,
    ZONES_PER_AXIS,
    zone_index,
)
from pitchledger.functions.expressions import named_columns, sum_columns, with_columns
from pitchledger.operators.metrics import PLAYER_SEASON_COLUMNS
from pitchledger.operators.sequences import with_next_on_ball

_NUM_ZONES = ZONES_PER_AXIS**2
# Sentinel destination for actions that do not move the ball to a teammate.
_NO_ZONE = _NUM_ZONES
_ZONE_INDEX = f"{ZONES_PER_AXIS} * zone_x + zone_y"


def aggregate_pitch_zones(events: DataFrame) -> DataFrame:
    """Count events, successes and distinct players per team, event type and zone, for heat maps."""
    zone_counts = (
        events.where("type IS NOT NULL")
        .groupBy(
            "team_id",
            "type",
            *named_columns(zone_x=zone_index("x"), zone_y=zone_index("y")),
        )
        .agg(
            *named_columns(
                n_events="count(*)",
                successes=f"count_if({IS_SUCCESS})",
                players="count(DISTINCT player_id)",
            )
        )
    )
    # Each window partition has at most one row per zone, regardless of the team's event count.
    return with_columns(
        zone_counts, share="n_events / sum(n_events) OVER (PARTITION BY team_id, type)"
    )


def compute_expected_threat(headers: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the probability that possession in a zone leads to a goal, per competition.

    Spark aggregates the events into transition counts between zones. That leaves at most 100 x 101 rows per
    competition, so a single task can solve its Markov chain exactly.
    """
    return _compute_zone_threats(
        _count_zone_transitions(events).join(headers, "match_id")
    )


def compute_player_action_values(headers: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the threat added by completed passes and dribbles, and lost through turnovers, per player season."""
    scratch = ScratchSpace(headers.sparkSession, "action-values")
    transitions = scratch.keep(
        _count_zone_transitions(events, "player_id", "type")
        .join(headers, "match_id")
        .groupBy(*PLAYER_SEASON_COLUMNS, "type", "origin", "destination")
        .agg(*sum_columns("actions", "goals", "turnovers"))
    )
    threats = scratch.keep(
        _compute_zone_threats(transitions).selectExpr(
            "competition", f"{_ZONE_INDEX} AS zone", "threat"
        )
    )
    valued_actions = transitions.where(f"destination != {_NO_ZONE} OR turnovers > 0")
    for zone_column in ("origin", "destination"):
        valued_actions = valued_actions.join(
            threats.toDF("competition", zone_column, f"{zone_column}_threat"),
            ["competition", zone_column],
            "left",
        )
    value_template = "coalesce(sum(IF(type = '{}', actions * (destination_threat - origin_threat), NULL)), 0)"
    return valued_actions.groupBy(*PLAYER_SEASON_COLUMNS).agg(
        *named_columns(
            moves=f"sum(IF(destination = {_NO_ZONE}, 0, actions))",
            turnovers="sum(turnovers)",
            pass_value=value_template.format("pass"),
            dribble_value=value_template.format("dribble"),
            turnover_cost="sum(turnovers * origin_threat)",
        )
    )


def _count_zone_transitions(events: DataFrame, *keys: str) -> DataFrame:
    """Count on-ball events by match, ``keys``, ``origin`` zone and ``destination`` zone."""

    def flat_zone_index(x: str, y: str) -> str:
        return f"{ZONES_PER_AXIS} * {zone_index(x)} + {zone_index(y)}"

    is_move = "outcome = 'complete' AND next_team_id = team_id"
    zone_columns = named_columns(
        origin=flat_zone_index("x", "y"),
        destination=f"IF({is_move}, {flat_zone_index('next_x', 'next_y')}, {_NO_ZONE})",
    )
    return (
        with_next_on_ball(events, "team_id", "x", "y")
        .groupBy("match_id", *keys, *zone_columns)
        .agg(
            *named_columns(
                actions="count(*)",
                goals=EVENT_TOTALS["goals"],
                turnovers="count_if(outcome = 'incomplete')",
            )
        )
    )


def _compute_zone_threats(transition_counts: DataFrame) -> DataFrame:
    transitions = transition_counts.groupBy("competition", "origin", "destination").agg(
        *sum_columns("actions", "goals")
    )
    return transitions.groupBy("competition").applyInArrow(
        _solve_threat,
        "competition string, zone_x int, zone_y int, actions long, goals long, moves long, threat double",
    )


def _solve_threat(transitions: pa.Table) -> pa.Table:
    origin = transitions["origin"].to_numpy()
    transition_counts = np.zeros((_NUM_ZONES, _NUM_ZONES + 1), dtype=np.int64)
    transition_counts[origin, transitions["destination"].to_numpy()] = transitions[
        "actions"
    ].to_numpy()
    goals = np.zeros(_NUM_ZONES, dtype=np.int64)
    np.add.at(goals, origin, transitions["goals"].to_numpy())
    actions = transition_counts.sum(axis=1)
    moves = transition_counts[:, :_NO_ZONE]

    # Zones with no path to a goal have a threat of exactly 0. Excluding them gives the linear system a unique solution.
    can_reach_goal = goals > 0
    while (frontier := ~can_reach_goal & moves[:, can_reach_goal].any(axis=1)).any():
        can_reach_goal |= frontier
    threat = np.zeros(_NUM_ZONES)
    coefficients = (np.diag(actions) - moves)[np.ix_(can_reach_goal, can_reach_goal)]
    threat[can_reach_goal] = np.linalg.solve(coefficients, goals[can_reach_goal]).clip(
        0, 1
    )

    active_zones = np.flatnonzero(actions).astype(np.int32)
    return pa.table(
        {
            "competition": pa.repeat(transitions["competition"][0], len(active_zones)),
            "zone_x": active_zones // ZONES_PER_AXIS,
            "zone_y": active_zones % ZONES_PER_AXIS,
            "actions": actions[active_zones],
            "goals": goals[active_zones],
            "moves": moves.sum(axis=1)[active_zones],
            "threat": threat[active_zones],
        }
    )
