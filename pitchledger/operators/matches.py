"""Statistics per match and per side."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pitchledger.distributed.ordered import OrderedGroups
from pitchledger.functions.events import (
    IS_GOAL,
    IS_SHOT,
    PLAY_ORDER,
    select_event_totals,
)
from pitchledger.functions.expressions import (
    named_columns,
    coalesce_to_zero,
    struct_expr,
)
from pitchledger.functions.fixed_point import to_decimal, from_decimal

SIDES = ("home", "away")
# (side, opponent) pairs.
SIDE_OPPONENT_PAIRS = (("home", "away"), ("away", "home"))

_TEAM_AND_SCORE_COLUMNS = ("home_team_id", "away_team_id", "score_home", "score_away")


def get_corrected_match_ids(headers: DataFrame) -> DataFrame:
    """Return the ids of matches loaded from a corrected re-export, in ascending order."""
    return headers.where("corrected").select("match_id").orderBy("match_id")


def match_summary(headers: DataFrame, events: DataFrame, match_id: int) -> DataFrame:
    """Return one match's scoreline, correction flag and event count. The result is empty for an unknown id."""
    if match_id is None:
        raise ValueError("a match summary needs a match id")
    match_filter = col("match_id") == match_id
    event_counts = (
        events.where(match_filter)
        .groupBy("match_id")
        .agg(*named_columns(events="count(*)"))
    )
    scoreline = named_columns(
        result="concat(home_team_name, ' ', score_home, '-', score_away, ' ', away_team_name)"
    )
    return (
        headers.where(match_filter)
        .join(event_counts, "match_id", "left")
        .select(
            "match_id",
            "competition",
            "season",
            "match_date",
            *scoreline,
            "corrected",
            *coalesce_to_zero("events"),
        )
    )


def with_side_totals(headers: DataFrame, events: DataFrame, *totals: str) -> DataFrame:
    """Add ``home_<total>`` and ``away_<total>`` to the headers for the given event totals, defaulting to 0.

    Events are attributed by team id, so if both sides have the same id, they count for both.
    """
    team_totals = events.groupBy("match_id", "team_id").agg(
        *named_columns(**select_event_totals(*totals))
    )
    side_exprs = {
        f"{side}_{total}": f"coalesce(max(IF(team_id = {side}_team_id, {total}, NULL)), 0)"
        for side in SIDES
        for total in totals
    }
    return (
        headers.join(team_totals, "match_id", "left")
        .groupBy(*headers.columns)
        .agg(*named_columns(**side_exprs))
    )


def score_reconciliation(headers: DataFrame, events: DataFrame) -> DataFrame:
    """Compare each match's declared score with the goals counted from its events."""
    declared_scores = headers.select(
        "match_id", "competition", *_TEAM_AND_SCORE_COLUMNS
    )
    return with_side_totals(declared_scores, events.where(IS_GOAL), "goals").selectExpr(
        "match_id",
        "competition",
        "score_home",
        "home_goals AS events_home_goals",
        "score_away",
        "away_goals AS events_away_goals",
        "home_goals = score_home AND away_goals = score_away AS reconciles",
    )


def reconciliation_report(headers: DataFrame, events: DataFrame) -> DataFrame:
    """Return the score reconciliation sorted with mismatches first, then by match id."""
    return score_reconciliation(headers, events).orderBy("reconciles", "match_id")


def compute_team_match_stats(headers: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each side's attacking and defensive statistics, as two rows per match."""
    count_metrics = ("shots", "passes", "passes_completed", "tackles_won")
    side_structs = [
        struct_expr(
            side=f"'{side}'",
            team_id=f"{side}_team_id",
            opponent_id=f"{opponent}_team_id",
            goals_for=f"score_{side}",
            goals_against=f"score_{opponent}",
            **{metric: f"{side}_{metric}" for metric in count_metrics},
            xg_for=from_decimal(f"{side}_xg"),
            xg_against=from_decimal(f"{opponent}_xg"),
            pass_share=f"try_divide({side}_passes, home_passes + away_passes)",
        )
        for side, opponent in SIDE_OPPONENT_PAIRS
    ]
    totals = with_side_totals(
        headers.select("match_id", *_TEAM_AND_SCORE_COLUMNS),
        events,
        *count_metrics,
        "xg",
    )
    return totals.selectExpr("match_id", f"inline(array({', '.join(side_structs)}))")


def build_match_timeline(headers: DataFrame, events: DataFrame) -> DataFrame:
    """Number shots in play order and add both sides' cumulative goals and expected goals, including the current shot."""
    all_shots = events.where(f"{IS_SHOT} AND match_id IS NOT NULL")
    shots = all_shots.join(
        headers.select("match_id", "home_team_id", "away_team_id"), "match_id"
    )
    goal_exprs = {
        f"{side}_goals": f"IF(team_id = {side}_team_id AND outcome = 'goal', 1, 0)"
        for side in SIDES
    }
    xg_exprs = {
        f"{side}_xg": to_decimal(f"IF(team_id = {side}_team_id, coalesce(xg, 0), 0)")
        for side in SIDES
    }
    return (
        OrderedGroups.of(shots, ["match_id"], PLAY_ORDER, sized_by=all_shots)
        .with_running_totals(shot_no="1", **goal_exprs, **xg_exprs)
        .rows.select(
            "match_id",
            *named_columns(shot_no="CAST(shot_no AS INT)"),
            *("minute", "second", "team_id", "player_id", "outcome", *goal_exprs),
            *named_columns(**{column: from_decimal(column) for column in xg_exprs}),
        )
    )
