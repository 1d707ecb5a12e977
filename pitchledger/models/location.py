"""Shot goal and pass completion probability models that use pitch location as their only input."""

from pyspark.sql import DataFrame

from pitchledger.distributed.scratch import ScratchSpace
from pitchledger.functions.events import IS_PASS, IS_SHOT, distance_metres
from pitchledger.functions.expressions import named_columns, with_columns
from pitchledger.models.training import (
    DEFAULT_CUT_OFF,
    Evaluation,
    TrainingResult,
    fit_classifier,
    load_score_expressions,
    report,
    with_holdout_flag,
)

# Coordinates are rounded to the nearest integer (about a metre). A single scan aggregates the events to counts per
# grid cell, so the size of the training and evaluation data is bounded regardless of the number of events.
_X, _Y = "rint(x)", "rint(y)"
_FEATURES = (_X, f"abs({_Y} - 50)", distance_metres(f"100 - {_X}", f"{_Y} - 50"))
# Predicted probabilities are clipped to [epsilon, 1 - epsilon].
_PROBABILITY_EPSILON = 1e-6


def train_shot_goal_model(
    headers: DataFrame,
    events: DataFrame,
    folder: str,
    cutoff_date: str = DEFAULT_CUT_OFF,
) -> TrainingResult:
    """Train an in-house expected goals (xG) model and score every shot, including those without a provider xG."""
    shots = events.where(IS_SHOT).selectExpr(
        "match_id", "event_id", "x", "y", "outcome = 'goal' AS is_goal"
    )
    return _train_and_score(
        with_holdout_flag(headers, cutoff_date), shots, "is_goal", "p_goal", folder
    )


def train_pass_completion_model(
    headers: DataFrame,
    events: DataFrame,
    folder: str,
    cutoff_date: str = DEFAULT_CUT_OFF,
) -> TrainingResult:
    """Train a pass completion model and score every pass, giving a baseline for evaluating passers."""
    passes = events.where(IS_PASS).selectExpr(
        "match_id",
        "event_id",
        "player_id",
        "x",
        "y",
        "outcome = 'complete' AS completed",
    )
    return _train_and_score(
        with_holdout_flag(headers, cutoff_date),
        passes,
        "completed",
        "p_complete",
        folder,
    )


def load_probability_sql(folder: str) -> str:
    """Load the model saved at ``folder`` as a SQL probability expression over the columns ``x`` and ``y``."""
    (log_odds,) = load_score_expressions(_FEATURES, folder)
    return _clip_probability(f"1 / (1 + exp(-({log_odds})))")


def _train_and_score(
    matches: DataFrame,
    attempts: DataFrame,
    label_col: str,
    probability_col: str,
    folder: str,
) -> TrainingResult:
    spark = attempts.sparkSession
    attempts = attempts.join(matches.select("match_id", "held_out"), "match_id")
    with ScratchSpace(spark, "location-cells") as scratch:
        cell_counts, metrics = scratch.keep_and_measure(
            attempts.where(f"{label_col} IS NOT NULL")
            .groupBy("held_out", *named_columns(x=_X, y=_Y, label=label_col))
            .agg(*named_columns(weight="count(*)")),
            base_rate="try_divide(sum(IF(label AND NOT held_out, weight, 0)), sum(IF(held_out, 0, weight)))",
        )
        fit_classifier(cell_counts.where("NOT held_out"), _FEATURES, 2, folder)
        probability_sql = load_probability_sql(folder)
        baseline_sql = _clip_probability(f"{metrics['base_rate'] or 0}D")
        losses = cell_counts.where("held_out").selectExpr(
            "coalesce(sum(weight), 0)",
            _log_loss_sql(probability_sql),
            _log_loss_sql(baseline_sql),
        )
        evaluation = report(spark, folder, Evaluation("log_loss", *losses.first()))
    return TrainingResult(
        with_columns(attempts, **{probability_col: probability_sql}), evaluation
    )


def _clip_probability(probability_sql: str) -> str:
    return f"least(greatest({probability_sql}, {_PROBABILITY_EPSILON}D), 1 - {_PROBABILITY_EPSILON}D)"


def _log_loss_sql(probability_sql: str) -> str:
    return f"-sum(weight * ln(IF(label, {probability_sql}, 1 - {probability_sql}))) / sum(weight)"
