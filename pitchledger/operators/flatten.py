"""Flatten nested match rows into the header, roster and event tables."""

from pyspark.sql import DataFrame

from pitchledger import schemas
from pitchledger.functions.events import CLOCK_ORDER
from pitchledger.sources.dataset import MatchTables


def flatten(matches: DataFrame) -> MatchTables:
    return MatchTables(
        match_headers(matches), match_rosters(matches), match_events(matches)
    )


def match_headers(matches: DataFrame) -> DataFrame:
    return matches.selectExpr(
        "match_id",
        "competition",
        "season",
        "match_date",
        "home_team.team_id AS home_team_id",
        "home_team.name AS home_team_name",
        "away_team.team_id AS away_team_id",
        "away_team.name AS away_team_name",
        "score.home AS score_home",
        "score.away AS score_away",
        "coalesce(corrected, false) AS corrected",
        *{schemas.EXTRAS_COLUMN}.intersection(matches.columns),
    )


def match_rosters(matches: DataFrame) -> DataFrame:
    return matches.selectExpr("match_id", "inline(players)")


def match_events(matches: DataFrame) -> DataFrame:
    return matches.selectExpr("match_id", "inline(events)")


def extract_numbered_events(matches: DataFrame) -> DataFrame:
    """Extract events with ``event_no``, their position by match clock. Arrays are sorted per row to avoid a shuffle."""
    sort_keys = ", ".join(f"event.{column}" for column in CLOCK_ORDER)
    sorted_events = (
        f"sort_array(transform(events, event -> struct({sort_keys}, event AS event)))"
    )
    return matches.selectExpr(
        "match_id", f"posexplode({sorted_events}) AS (position, entry)"
    ).selectExpr(
        "match_id",
        *(f"entry.event.{column}" for column in schemas.EVENT.names),
        "position + 1 AS event_no",
    )
