"""Predict the goal margin of future matches as home advantage plus the difference in team ratings."""

from pyspark.sql import DataFrame

from pitchledger.distributed.scratch import ScratchSpace
from pitchledger.distributed.skew import skew_join
from pitchledger.functions.expressions import named_columns
from pitchledger.models.training import (
    DEFAULT_CUT_OFF,
    Evaluation,
    TrainingResult,
    report,
    with_holdout_flag,
)
from pitchledger.operators.teams import team_results
from pitchledger.schemas import DOUBLE, LONG, struct
from pitchledger.sources.filesystem import HadoopFolder
from pitchledger.sources.parquet import read_parquet, write_parquet

# Margins are noisy, so ratings are shrunk toward zero with a prior of this many draws against an average team.
PRIOR_MATCHES = 8
OPPONENT_ADJUSTMENT_ITERATIONS = 2


def train_match_result_model(
    headers: DataFrame, folder: str, cutoff_date: str = DEFAULT_CUT_OFF
) -> TrainingResult:
    """Train on matches before the cutoff date and predict the margin of matches on or after it."""
    matches = with_holdout_flag(
        headers.where("home_team_id != away_team_id"), cutoff_date
    )
    mean_margin = fit_margin_model(matches.where("NOT held_out"), folder)
    fixtures = matches.where("held_out").selectExpr(
        "match_id", "home_team_id", "away_team_id", "score_home - score_away AS margin"
    )
    predictions = predict_margins(fixtures, folder)
    errors = predictions.selectExpr(
        "count(*)",
        "avg(pow(margin - predicted_margin, 2))",
        f"avg(pow(margin - {mean_margin}D, 2))",
    )
    return TrainingResult(
        predictions,
        report(
            headers.sparkSession,
            folder,
            Evaluation("mean_squared_error", *errors.first()),
        ),
    )


def fit_margin_model(headers: DataFrame, folder: str) -> float:
    """Fit and save team ratings and the home advantage (the mean home margin), and return the home advantage.

    Each rating is initialized to the team's smoothed mean margin, net of home advantage. Each iteration then
    adjusts it by the ratings of the team's opponents, which approximates a ridge regression of margins on teams.
    """
    spark = headers.sparkSession
    with ScratchSpace(spark, "meetings") as scratch:
        matchups, metrics = scratch.keep_and_measure(
            team_results(headers)
            .groupBy("team_id", "opponent_id", "at_home")
            .agg(*named_columns(played="count(*)", margin="double(sum(margin))")),
            advantage="coalesce(sum(IF(at_home, margin, 0)) / sum(IF(at_home, played, 0)), 0)",
        )
        home_advantage = metrics["advantage"]
        adjusted_margin_sql = (
            f"margin - IF(at_home, 1, -1) * played * {home_advantage}D"
        )
        ratings = _compute_smoothed_ratings(matchups, adjusted_margin_sql)
        for _ in range(OPPONENT_ADJUSTMENT_ITERATIONS):
            opponent_ratings = ratings.withColumnRenamed("team_id", "opponent_id")
            ratings = _compute_smoothed_ratings(
                skew_join(matchups, opponent_ratings, ["opponent_id"]),
                f"{adjusted_margin_sql} + played * rating",
            )
        write_parquet(ratings, f"{folder}/ratings")
    HadoopFolder(spark, folder).publish_text("home_advantage.txt", str(home_advantage))
    return home_advantage


def predict_margins(fixtures: DataFrame, folder: str) -> DataFrame:
    """Add ``predicted_margin`` using the model saved at ``folder``. Unseen teams get the average rating of 0."""
    spark = fixtures.sparkSession
    home_advantage = float(HadoopFolder(spark, folder).read_text("home_advantage.txt"))
    ratings = read_parquet(
        spark, struct(team_id=LONG, rating=DOUBLE), f"{folder}/ratings"
    )
    with_ratings = fixtures
    for side in ("home", "away"):
        with_ratings = with_ratings.join(
            ratings.toDF(f"{side}_team_id", f"{side}_rating"), f"{side}_team_id", "left"
        )
    margin_sql = f"{home_advantage}D + coalesce(home_rating, 0) - coalesce(away_rating, 0) AS predicted_margin"
    return with_ratings.selectExpr(*fixtures.columns, margin_sql)


def _compute_smoothed_ratings(matchups: DataFrame, margin_sql: str) -> DataFrame:
    return matchups.groupBy("team_id").agg(
        *named_columns(rating=f"sum({margin_sql}) / (sum(played) + {PRIOR_MATCHES})")
    )
