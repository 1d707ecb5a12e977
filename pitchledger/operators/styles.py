"""Playing style profiles and player similarity, based on event locations and types."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pitchledger.distributed.neighbours import nearest_neighbours
from pitchledger.distributed.scratch import ScratchSpace
from pitchledger.functions.expressions import named_columns
from pitchledger.functions.fixed_point import to_decimal, from_decimal

MIN_PROFILE_EVENTS = 50

STYLE_FEATURES = {
    "depth": from_decimal(f"avg({to_decimal('x')})"),
    "width": from_decimal(f"avg({to_decimal('abs(y - 50)')})"),
    "pass_share": "count_if(type = 'pass') / count(*)",
    "shot_share": "count_if(type = 'shot') / count(*)",
    "tackle_share": "count_if(type = 'tackle') / count(*)",
}
# A standard deviation below this is floating-point noise on a feature that is constant across players.
_ZERO_SPREAD_TOLERANCE = 1e-11


def build_style_profiles(
    events: DataFrame, min_events: int = MIN_PROFILE_EVENTS
) -> DataFrame:
    """Return style features as z-scores across the players with at least ``min_events`` events of non-null type."""
    features = (
        events.where("type IS NOT NULL")
        .groupBy("player_id")
        .agg(*named_columns(n_events="count(*)", **STYLE_FEATURES))
        .where(col("n_events") >= min_events)
    )
    features, feature_stats = ScratchSpace(
        events.sparkSession, "profiles"
    ).keep_and_measure(
        features,
        **{
            feature: f"array(avg({feature}), stddev_pop({feature}))"
            for feature in STYLE_FEATURES
        },
    )
    z_scores = {
        feature: (
            f"({feature} - {mean}D) / {stddev}D"
            if (stddev or 0) > _ZERO_SPREAD_TOLERANCE
            else "0D"
        )
        for feature, (mean, stddev) in feature_stats.items()
    }
    return features.select("player_id", "n_events", *named_columns(**z_scores))


def find_similar_players(profiles: DataFrame, neighbours: int = 5) -> DataFrame:
    """Return each player's nearest neighbours by style profile, closest first."""
    similar_players = nearest_neighbours(
        profiles.withColumnRenamed("player_id", "id"), list(STYLE_FEATURES), neighbours
    )
    return similar_players.withColumnRenamed("id", "player_id")
