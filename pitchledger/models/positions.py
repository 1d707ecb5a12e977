"""Predict the position a player actually played in a match, using only that player's events."""

from pyspark.sql import DataFrame

from pitchledger.distributed.scratch import ScratchSpace
from pitchledger.functions.expressions import named_columns, sql_string_list
from pitchledger.models.training import (
    DEFAULT_CUT_OFF,
    Evaluation,
    TrainingResult,
    fit_classifier,
    load_score_expressions,
    report,
    with_holdout_flag,
)
from pitchledger.operators.styles import STYLE_FEATURES

FIELD_POSITIONS = ("GK", "DF", "MF", "FW")
MIN_ENTRY_EVENTS = 5

# Features are discretized so that training runs on a bounded number of distinct examples, weighted by count.
_POSITION_FEATURES = {
    "depth": f"rint({STYLE_FEATURES['depth']})",
    **{
        feature: f"rint(20 * {STYLE_FEATURES[feature]}) / 20"
        for feature in ("pass_share", "shot_share", "tackle_share")
    },
}


def train_position_model(
    headers: DataFrame,
    rosters: DataFrame,
    events: DataFrame,
    folder: str,
    cutoff_date: str = DEFAULT_CUT_OFF,
) -> TrainingResult:
    """Train a classifier and predict a field position for each roster entry with enough events, including substitutes."""
    spark = events.sparkSession
    player_features = (
        events.groupBy("match_id", "player_id")
        .agg(*named_columns(n_events="count(*)", **_POSITION_FEATURES))
        .where(f"n_events >= {MIN_ENTRY_EVENTS}")
    )
    label_sql = f"nullif(array_position(array({sql_string_list(FIELD_POSITIONS)}), position), 0) - 1 AS label"
    roster_entries, metrics = ScratchSpace(spark, "position-entries").keep_and_measure(
        rosters.join(player_features, ["match_id", "player_id"])
        .join(with_holdout_flag(headers, cutoff_date), "match_id")
        .selectExpr(
            "match_id",
            "player_id",
            "position",
            "held_out",
            label_sql,
            *_POSITION_FEATURES,
        ),
        commonest="mode(IF(held_out, NULL, label), true)",
    )
    examples = (
        roster_entries.where("label IS NOT NULL AND NOT held_out")
        .groupBy("label", *_POSITION_FEATURES)
        .agg(*named_columns(weight="count(*)"))
    )
    fit_classifier(examples, list(_POSITION_FEATURES), len(FIELD_POSITIONS), folder)

    class_scores = zip(
        load_score_expressions(list(_POSITION_FEATURES), folder), FIELD_POSITIONS
    )
    candidates_sql = ", ".join(
        f"struct({score} AS score, '{position}' AS position)"
        for score, position in class_scores
    )
    predictions = roster_entries.selectExpr(
        "*", f"greatest({candidates_sql}).position AS predicted_position"
    )
    accuracies = predictions.where("label IS NOT NULL AND held_out").selectExpr(
        "count(*)",
        "avg(double(predicted_position = position))",
        f"avg(double(label = {metrics['commonest'] or 0}))",
    )
    return TrainingResult(
        predictions.select(
            "match_id", "player_id", "position", "held_out", "predicted_position"
        ),
        report(spark, folder, Evaluation("accuracy", *accuracies.first())),
    )
