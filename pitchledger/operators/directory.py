"""Player lookup by normalized name, including former names. Players are never merged by name."""

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, desc

from pitchledger.distributed.scratch import ScratchSpace
from pitchledger.distributed.skew import skew_join
from pitchledger.functions.expressions import named_columns
from pitchledger.operators.metrics import get_roster_entries


def build_search_key(name: str) -> str:
    """Normalize a name: strip combining marks, lowercase it, and join its alphanumeric tokens with single spaces.

    Nothing is transliterated, so letters with no decomposition (such as a slashed o) and non-Latin scripts are
    preserved. The result is locale-independent.
    """
    unaccented = "".join(
        char
        for char in unicodedata.normalize("NFD", name)
        if unicodedata.category(char)[0] != "M"
    )
    return " ".join(
        "".join(
            char if unicodedata.category(char)[0] in "LN" else " "
            for char in unaccented.lower()
        ).split()
    )


def build_player_directory(
    headers: DataFrame, rosters: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Build one row per player and exact name from all roster entries that have a player id and a header.

    Each row has the name's ``search_key``, its number of ``matches`` with their first and last date, the name and
    team from the player's latest entry, and ``namesakes``, the number of other players with the same key. Spark SQL
    has no Unicode decomposition, so keys are computed in a Python UDF, after aggregating by player and name.
    """

    def build_search_keys(names: pa.Array) -> pa.Array:
        return pa.array(
            [build_search_key(name or "") for name in names.to_pylist()], pa.string()
        )

    latest_entry = "max(struct(match_date, match_id, name AS current_name, team_id AS current_team_id))"
    agg_columns = named_columns(
        matches="count(*)",
        first_date="min(match_date)",
        last_date="max(match_date)",
        latest=latest_entry,
    )
    names = (
        get_roster_entries(headers, rosters)
        .groupBy("player_id", "name")
        .agg(*agg_columns)
    )
    names = scratch.keep(
        names.withColumn("search_key", arrow_udf(build_search_keys, "string")("name"))
    )
    latest_per_player = names.groupBy("player_id").agg(
        *named_columns(now="max(latest)")
    )
    namesake_counts = names.groupBy("search_key").agg(
        *named_columns(namesakes="count(DISTINCT player_id) - 1")
    )
    return skew_join(
        skew_join(names, latest_per_player, ["player_id"]),
        namesake_counts,
        ["search_key"],
    ).select(
        *("player_id", "name", "search_key", "matches", "first_date", "last_date"),
        *("now.current_name", "now.current_team_id", "namesakes"),
    )


def find_players(directory: DataFrame, name: str) -> DataFrame:
    """Return the directory rows that match the search key of ``name``, most recently used first."""
    return directory.where(col("search_key") == build_search_key(name)).orderBy(
        desc("last_date"), "player_id", "name"
    )
