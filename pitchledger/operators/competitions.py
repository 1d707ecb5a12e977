"""Aggregations per competition and season."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from pitchledger.functions.events import IS_SHOT, XG_LIMB_SUMS, select_event_totals
from pitchledger.functions.expressions import named_columns, sum_columns
from pitchledger.functions.fixed_point import (
    to_decimal,
    from_limbs,
    from_fixed_point,
    round_decimal,
    to_fixed_point,
)

XG_PERCENTILES = (10, 25, 50, 75, 90, 99)
# Accuracy for percentile_approx. The maximum rank error is its inverse: 0.1 percentage points.
PERCENTILE_ACCURACY = 1_000


def matches_per_competition(headers: DataFrame) -> DataFrame:
    """Count matches and sum the goals declared in their headers, per competition and season."""
    return (
        headers.groupBy("competition", "season")
        .agg(
            *named_columns(
                matches="count(*)", total_goals="sum(score_home + score_away)"
            )
        )
        .orderBy("competition", "season")
    )


def goals_per_competition(headers: DataFrame, events: DataFrame) -> DataFrame:
    """Return goals, shots and mean xG per shot for each competition with events, sorted by goals descending."""
    per_match = events.groupBy("match_id").agg(
        *named_columns(
            **select_event_totals("goals", "shots"),
            **XG_LIMB_SUMS,
            rated=f"count_if({IS_SHOT} AND xg IS NOT NULL)",
        )
    )
    avg_xg_cols = named_columns(
        avg_xg_per_shot=round_decimal(f"try_divide({from_limbs('xg')}, rated)", 3)
    )
    return (
        per_match.join(headers, "match_id")
        .groupBy("competition")
        .agg(*sum_columns("goals", "shots", "rated", *XG_LIMB_SUMS))
        .select("competition", "goals", "shots", *avg_xg_cols)
        .orderBy(desc("goals"), "competition")
    )


def compute_xg_calibration(headers: DataFrame, events: DataFrame) -> DataFrame:
    """Compare expected with actual goals per competition and xG bin of width 0.1, including the Brier score."""
    per_match = (
        events.where(f"{IS_SHOT} AND outcome IS NOT NULL AND xg IS NOT NULL")
        .groupBy(
            "match_id",
            *named_columns(
                band=f"CAST(least(greatest(10 * floor({to_decimal('xg')}, 1), 0), 9) AS INT)"
            ),
        )
        .agg(
            *named_columns(
                **select_event_totals("shots", "goals"),
                expected="sum(xg)",
                squared_error="sum(pow(xg - IF(outcome = 'goal', 1, 0), 2))",
            )
        )
    )
    return (
        per_match.join(headers, "match_id")
        .groupBy("competition", "band")
        .agg(
            *sum_columns("shots", "goals"),
            *named_columns(
                mean_xg="sum(expected) / sum(shots)",
                goal_rate="sum(goals) / sum(shots)",
                brier="sum(squared_error) / sum(shots)",
            ),
        )
    )


def compute_xg_quantiles(headers: DataFrame, events: DataFrame) -> DataFrame:
    """Compute approximate shot xG percentiles per competition and season, using mergeable sketches to avoid a sort."""
    percentiles_sql = ", ".join(map(str, XG_PERCENTILES))
    fractions_sql = ", ".join(str(percentile / 100) for percentile in XG_PERCENTILES)
    return (
        events.where(f"{IS_SHOT} AND xg IS NOT NULL")
        .join(headers, "match_id")
        .groupBy("competition", "season")
        .agg(
            *named_columns(
                shots="count(*)",
                marks=f"percentile_approx(xg, array({fractions_sql}), {PERCENTILE_ACCURACY})",
            )
        )
        .selectExpr(
            "*",
            f"explode(map_from_arrays(array({percentiles_sql}), marks)) AS (pct, xg)",
        )
        .select("competition", "season", "pct", "shots", "xg")
    )


def dashboard_rollup(match_stats: DataFrame) -> DataFrame:
    """Roll up player metrics to team, season, competition and overall level, with exact distinct counts.

    Distinct matches and distinct players are counted in separate rollups, each pre-aggregated to one row per
    team and match or player. A single rollup with both counts would expand every input row twelvefold.
    """
    team_keys = ("competition", "season", "team_id")
    metric_cols = ("minutes", "goals", "shots", "passes", "passes_completed")
    per_match = match_stats.groupBy(*team_keys, "match_id").agg(
        *sum_columns(*metric_cols), *named_columns(xg=f"sum({to_fixed_point('xg')})")
    )
    level_sql = "CASE grouping_id() WHEN 0 THEN 'team' WHEN 1 THEN 'season' WHEN 3 THEN 'competition' ELSE 'all' END"
    totals = per_match.rollup(*team_keys).agg(
        *named_columns(level=level_sql, matches="count(DISTINCT match_id)"),
        *sum_columns(*metric_cols, "xg"),
    )
    team_players = match_stats.select(*team_keys, "player_id").distinct()
    player_counts = team_players.rollup(*team_keys).agg(
        *named_columns(level=level_sql, players="count(DISTINCT player_id)")
    )
    return (
        totals.unionByName(player_counts, allowMissingColumns=True)
        .groupBy("level", *team_keys)
        .agg(
            *sum_columns("matches", "players", "minutes", "goals", "shots"),
            *named_columns(
                xg=from_fixed_point("sum(xg)"),
                pass_completion_pct="try_divide(100 * sum(passes_completed), sum(passes))",
            ),
        )
    )
