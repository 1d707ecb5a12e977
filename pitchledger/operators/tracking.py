"""Per-player movement aggregates from position tracking samples.

Each sample records a player's position, in pitch coordinates, at ``clock`` seconds into a match.
"""

from pyspark.sql import DataFrame

from pitchledger.distributed.ordered import OrderedGroups
from pitchledger.functions.events import FINAL_THIRD_START, distance_metres
from pitchledger.functions.expressions import (
    named_columns,
    coalesce_to_zero,
    sum_columns,
)
from pitchledger.operators.metrics import PLAYER_SEASON_COLUMNS

# Longer gaps between samples are excluded from tracked time and distance, because the player's path is unknown.
MAX_GAP_SECONDS = 30
# In metres per second. Anything faster exceeds sprinting speed, so it is a tracking error and is treated as a gap.
MAX_SPEED = 12


def compute_player_match_movement(samples: DataFrame, rosters: DataFrame) -> DataFrame:
    """Compute mean position, tracked time and distance covered per player and match.

    ``samples`` must include the match's ``competition`` and ``season``. ``minutes`` is joined from the roster (0 for
    players not on it) to show how much of their playing time was tracked.
    """
    step_distance = distance_metres("x - last_x", "y - last_y")
    elapsed = "clock - last_clock"
    is_valid_step = f"{elapsed} <= {MAX_GAP_SECONDS} AND {step_distance} <= {MAX_SPEED} * ({elapsed})"
    movement = (
        OrderedGroups.of(samples, ["match_id", "player_id"], ["clock", "x", "y"])
        .with_adjacent(last_clock="lag(clock)", last_x="lag(x)", last_y="lag(y)")
        .rows.groupBy("match_id", *PLAYER_SEASON_COLUMNS)
        .agg(
            *named_columns(
                samples="count(*)",
                final_third_samples=f"count_if(x > {FINAL_THIRD_START})",
                tracked_seconds=f"sum(IF({is_valid_step}, {elapsed}, 0))",
                distance_m=f"sum(IF({is_valid_step}, {step_distance}, 0))",
                mean_x="avg(x)",
                mean_y="avg(y)",
            )
        )
    )
    return movement.join(rosters, ["match_id", "player_id"], "left").select(
        *movement.columns, *coalesce_to_zero("minutes")
    )


def compute_player_season_movement(match_movement: DataFrame) -> DataFrame:
    """Roll up the per-match movement aggregates by player, competition and season."""
    weighted_means = {
        column: f"sum({column} * samples) / sum(samples)"
        for column in ("mean_x", "mean_y")
    }
    return match_movement.groupBy(*PLAYER_SEASON_COLUMNS).agg(
        *named_columns(matches="count(*)"),
        *sum_columns(
            "minutes", "samples", "final_third_samples", "tracked_seconds", "distance_m"
        ),
        *named_columns(**weighted_means),
    )
