"""Train each model on a dataset and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from pitchledger.distributed.scratch import new_scratch_path
from pitchledger.models import location, positions, results, roles
from pitchledger.operators.styles import build_style_profiles
from pitchledger.sources.dataset import Dataset


def shot_goal_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each shot's goal probability from its location."""
    dataset = Dataset(spark, folder)
    return location.train_shot_goal_model(
        dataset.headers, dataset.events, new_scratch_path(spark, "shot-model")
    ).predictions


def pass_completion_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each pass's completion probability from its start location."""
    dataset = Dataset(spark, folder)
    return location.train_pass_completion_model(
        dataset.headers, dataset.events, new_scratch_path(spark, "pass-model")
    ).predictions


def match_result_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the goal margin of held-out matches from earlier results."""
    return results.train_match_result_model(
        Dataset(spark, folder).headers, new_scratch_path(spark, "result-model")
    ).predictions


def position_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the position of roster entries from the player's events in the match."""
    tables = Dataset(spark, folder).match_tables
    return positions.train_position_model(
        *tables, new_scratch_path(spark, "position-model")
    ).predictions


def player_role_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster players into six roles by the locations and types of their events."""
    profiles = build_style_profiles(Dataset(spark, folder).events)
    return roles.cluster_player_roles(profiles, new_scratch_path(spark, "role-model"))
