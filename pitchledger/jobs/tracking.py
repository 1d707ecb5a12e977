"""Archive high-volume position tracking data by season and match, and pre-aggregate it to avoid most raw scans."""

from pyspark.sql import DataFrame

from pitchledger import schemas
from pitchledger.operators.tracking import (
    compute_player_match_movement,
    compute_player_season_movement,
)
from pitchledger.sources.parquet import read_parquet, write_parquet
from pitchledger.sources.seasons import write_by_season


def archive_tracking(
    samples: DataFrame, headers: DataFrame, rosters: DataFrame, folder: str
) -> DataFrame:
    """Write ``samples``, ``player_matches`` and ``player_seasons`` under a new folder and return ``player_seasons``.

    Samples are partitioned by competition and season and sorted by match, player and clock, so filtering on one
    match skips almost all row groups. Samples without a match header are archived but excluded from the summaries.
    """
    spark = samples.sparkSession
    samples = samples.select(*schemas.POSITION_SAMPLES.names)
    archived_samples = write_by_season(
        samples, headers, f"{folder}/samples", ["match_id", "player_id", "clock"]
    )

    def write_and_read_back(name: str, summary: DataFrame) -> DataFrame:
        write_parquet(summary, f"{folder}/{name}")
        return read_parquet(spark, summary.schema, f"{folder}/{name}")

    match_movement = write_and_read_back(
        "player_matches",
        compute_player_match_movement(
            archived_samples.where("season IS NOT NULL"), rosters
        ),
    )
    return write_and_read_back(
        "player_seasons", compute_player_season_movement(match_movement)
    )
