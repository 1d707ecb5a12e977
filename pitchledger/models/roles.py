"""Derive player roles by k-means clustering of style profiles, ignoring listed positions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, lit

from pitchledger.functions.expressions import named_columns
from pitchledger.operators.styles import STYLE_FEATURES
from pitchledger.sources.parquet import read_parquet, write_parquet


def cluster_player_roles(
    profiles: DataFrame, folder: str, num_roles: int = 6, seed: int = 1
) -> DataFrame:
    """Return each player's ``role`` and ``distance`` to its centroid. Saves centroids and sizes to ``folder/roles``."""
    assignments = _assign_clusters(profiles, num_roles, seed)
    centroids = assignments.groupBy("role").agg(
        *named_columns(
            players="count(*)",
            **{f"mean_{feature}": f"avg({feature})" for feature in STYLE_FEATURES},
        )
    )
    write_parquet(centroids, f"{folder}/roles")
    saved_centroids = read_parquet(
        profiles.sparkSession, centroids.schema, f"{folder}/roles"
    )
    squared_distance_sql = " + ".join(
        f"pow({feature} - mean_{feature}, 2)" for feature in STYLE_FEATURES
    )
    # Broadcast the centroids, which have only one row per role.
    return assignments.join(broadcast(saved_centroids), "role").selectExpr(
        "player_id", "n_events", "role", f"sqrt({squared_distance_sql}) AS distance"
    )


def _assign_clusters(profiles: DataFrame, num_roles: int, seed: int) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("role", lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*STYLE_FEATURES))
    )
    return (
        KMeans(k=num_roles, seed=seed, maxIter=30, tol=1e-2, predictionCol="role")
        .fit(features_df)
        .transform(features_df)
    )
