"""Top-k reports over per-match player metrics.

Candidates are keyed by player id, competition, season and name, so players who share a name stay separate and a
renamed player appears twice. Ties are broken by that key, which makes every leaderboard deterministic.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from pitchledger.functions.expressions import named_columns, sum_columns, with_columns
from pitchledger.functions.fixed_point import (
    SCALE_FACTOR,
    percentage,
    round_fixed_point,
    to_fixed_point,
)

_CANDIDATE_COLUMNS = ("player_id", "competition", "season", "name")


def top_scorers(match_stats: DataFrame, limit: int = 10) -> DataFrame:
    """Rank players by goals scored, and compare their goals with their expected goals."""
    scorers = _aggregate_candidates(match_stats).where("goals > 0")
    return _build_leaderboard(
        scorers, ["goals", "xg"], limit, ["goals", "xg", "goals_minus_xg", "matches"]
    )


def top_xg(match_stats: DataFrame, limit: int = 10, min_shots: int = 3) -> DataFrame:
    """Rank players with at least ``min_shots`` shots by total expected goals."""
    filtered_stats = (
        _filter_nonzero_stats(match_stats, "shots", "goals", "xg")
        if min_shots > 0
        else match_stats
    )
    shooters = _aggregate_candidates(filtered_stats).where(col("shots") >= min_shots)
    return _build_leaderboard(shooters, ["xg"], limit, ["xg", "goals", "shots"])


def best_pass_completion(
    match_stats: DataFrame, limit: int = 10, min_passes: int = 30
) -> DataFrame:
    """Rank players with at least ``max(min_passes, 1)`` passes by pass completion rate."""
    filtered_stats = _filter_nonzero_stats(match_stats, "passes", "passes_completed")
    passers = _aggregate_candidates(filtered_stats).where(
        col("passes") >= max(min_passes, 1)
    )
    return _build_leaderboard(
        passers,
        ["pass_completion_pct"],
        limit,
        ["passes", "completed", "pass_completion_pct"],
    )


def top_tacklers(
    match_stats: DataFrame, limit: int = 10, min_tackles: int = 10
) -> DataFrame:
    """Rank players with at least ``max(min_tackles, 1)`` tackles by tackle success rate."""
    filtered_stats = _filter_nonzero_stats(match_stats, "tackles", "tackles_won")
    tacklers = _aggregate_candidates(filtered_stats).where(
        col("tackles") >= max(min_tackles, 1)
    )
    output_columns = ["tackles", "tackles_won", "tackle_win_pct"]
    return _build_leaderboard(
        tacklers, ["tackle_win_pct", "tackles_won"], limit, output_columns
    )


def _filter_nonzero_stats(match_stats: DataFrame, *metrics: str) -> DataFrame:
    """Keep the appearances where at least one of the given metrics is nonzero."""
    return match_stats.where(" OR ".join(f"{metric} != 0" for metric in metrics))


def _aggregate_candidates(match_stats: DataFrame) -> DataFrame:
    """Aggregate the metrics for all leaderboards. Spark prunes the columns that a given leaderboard does not use."""
    totals = match_stats.groupBy(*_CANDIDATE_COLUMNS).agg(
        *sum_columns("goals", "shots", "passes", "tackles", "tackles_won"),
        *named_columns(
            completed="sum(passes_completed)",
            xg=f"sum({to_fixed_point('xg')})",
            matches="count(*)",
        ),
    )
    return with_columns(
        totals,
        xg=round_fixed_point("xg", 2),
        goals_minus_xg=round_fixed_point(f"goals * {SCALE_FACTOR} - xg", 2),
        pass_completion_pct=percentage("completed", "passes"),
        tackle_win_pct=percentage("tackles_won", "tackles"),
    )


def _build_leaderboard(
    candidates: DataFrame,
    sort_columns: list[str],
    limit: int,
    output_columns: list[str],
) -> DataFrame:
    """Rank the top ``limit`` candidates. Each task keeps its local top rows, and only the global top rows are numbered."""
    top_candidates = candidates.orderBy(
        *map(desc, sort_columns), *_CANDIDATE_COLUMNS
    ).limit(limit)
    entry_fields = ", ".join(
        [
            *(f"-{column} AS minus_{column}" for column in sort_columns),
            *_CANDIDATE_COLUMNS,
            *output_columns,
        ]
    )
    numbered = top_candidates.selectExpr(
        f"posexplode(sort_array(collect_list(struct({entry_fields})))) AS (position, entry)"
    )
    ranked = numbered.selectExpr("position + 1 AS place", "entry.*")
    return ranked.select("place", "name", "competition", "season", *output_columns)
