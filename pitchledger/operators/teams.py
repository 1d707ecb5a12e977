"""Team standings and ratings, computed from the scores in the match headers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pitchledger.distributed.linear import solve_linear
from pitchledger.distributed.ordered import with_group_ranks
from pitchledger.distributed.scratch import ScratchSpace, materialize
from pitchledger.distributed.sparse import SparseMatrix
from pitchledger.functions.expressions import (
    named_columns,
    struct_expr,
    union_by_name,
    sum_columns,
    with_columns,
)
from pitchledger.operators.matches import SIDE_OPPONENT_PAIRS

POINTS_PER_WIN = 3

# Elo parameters: the initial rating, the maximum change per month, and the rating difference that implies 10:1 odds.
ELO_INITIAL_RATING = 1500
ELO_K_FACTOR = 40
ELO_SCALE = 400

_WIN_LOSS_AGGREGATES = {
    "played": "count(*)",
    "won": "count_if(margin > 0)",
    "lost": "count_if(margin < 0)",
}


def team_results(headers: DataFrame) -> DataFrame:
    """Unpivot each match into one row per team, excluding matches whose home and away teams are the same."""
    side_structs = [
        struct_expr(
            team_id=f"{side}_team_id",
            team_name=f"{side}_team_name",
            opponent_id=f"{opponent}_team_id",
            at_home=str(side == "home"),
            goals_for=f"score_{side}",
            goals_against=f"score_{opponent}",
            margin=f"score_{side} - score_{opponent}",
        )
        for side, opponent in SIDE_OPPONENT_PAIRS
    ]
    return headers.where("home_team_id != away_team_id").selectExpr(
        "match_id",
        "competition",
        "season",
        "match_date",
        f"inline(array({', '.join(side_structs)}))",
    )


def build_league_table(headers: DataFrame) -> DataFrame:
    """Rank teams per competition and season by points, goal difference and goals scored; tied teams share a rank."""
    league_key = ["competition", "season"]
    results = team_results(headers)
    team_totals = results.groupBy(*league_key, "team_id").agg(
        *named_columns(
            team_name="max_by(team_name, struct(match_date, match_id))",
            drawn="count_if(margin = 0)",
            **_WIN_LOSS_AGGREGATES,
        ),
        *sum_columns("goals_for", "goals_against"),
    )
    standings = with_group_ranks(
        with_columns(team_totals, points=f"{POINTS_PER_WIN} * won + drawn"),
        league_key,
        sized_by=results,
        better_teams="struct(-points, goals_against - goals_for, -goals_for)",
    )
    return standings.selectExpr(
        *league_key,
        *(
            "team_id",
            "team_name",
            "played",
            "won",
            "drawn",
            "lost",
            "goals_for",
            "goals_against",
            "points",
        ),
        "CAST(better_teams + 1 AS INT) AS place",
    )


def compute_colley_ratings(headers: DataFrame) -> DataFrame:
    """Compute Colley ratings per season: win rates centred on 0.5 and adjusted for strength of schedule.

    Each team contributes one equation: (2 + played) * rating - the sum of its opponents' ratings = 1 + (won - lost) / 2.
    """
    matchups = materialize(
        team_results(headers)
        .groupBy("season", "team_id", "opponent_id")
        .agg(*named_columns(**_WIN_LOSS_AGGREGATES)),
        "meetings",
    )
    team_totals = matchups.groupBy("season", "team_id").agg(
        *sum_columns(*_WIN_LOSS_AGGREGATES)
    )
    equations = with_columns(
        team_totals, diagonal="2 + played", constant="1 + (won - lost) / 2"
    )
    diagonal_terms = equations.selectExpr(
        "season", "team_id", "team_id AS opponent_id", "diagonal AS weight"
    )
    terms = diagonal_terms.union(
        matchups.selectExpr("season", "team_id", "opponent_id", "-played")
    )
    with ScratchSpace(headers.sparkSession, "colley") as scratch:
        entries = scratch.keep_and_count(with_columns(terms, opponent_season="season"))
        matrix = SparseMatrix(
            entries, ["opponent_season", "opponent_id"], ["season", "team_id"], scratch
        )
        with matrix.iterating():
            ratings = solve_linear(equations, ["season", "team_id"], matrix.times)
    return team_totals.join(
        ratings.withColumnRenamed("value", "rating"), ["season", "team_id"]
    )


def compute_elo_ratings(headers: DataFrame) -> DataFrame:
    """Compute Elo ratings before and after each month in which a team played, across all competitions.

    Each month depends on the previous one, so months are processed sequentially. Each is one distributed step
    over all teams, and its ratings are materialized before the next one starts.
    """
    scratch = ScratchSpace(headers.sparkSession, "elo")
    matchups, stats = scratch.keep_and_measure(
        team_results(headers)
        .groupBy(
            *named_columns(match_month="left(match_date, 7)"), "team_id", "opponent_id"
        )
        .agg(*named_columns(matches="count(*)", earned="sum(signum(margin) + 1) / 2"))
        .sortWithinPartitions("match_month"),
        months="collect_set(match_month)",
    )
    initial_columns = named_columns(
        match_month="''",
        matches="0L",
        rating_before=f"{ELO_INITIAL_RATING}D",
        rating_after=f"{ELO_INITIAL_RATING}D",
    )
    history = [
        scratch.keep(
            matchups.select("team_id").distinct().select("team_id", *initial_columns)
        )
    ]
    for month in sorted(stats["months"]):
        history.append(
            scratch.keep(
                _apply_monthly_elo_update(
                    history[-1], matchups.where(col("match_month") == month)
                )
            )
        )
    return union_by_name(history).where("matches > 0")


def _apply_monthly_elo_update(ratings: DataFrame, matchups: DataFrame) -> DataFrame:
    """Update every team's rating with one month's results; ``matches`` is null for teams that did not play."""
    # Ratings have one row per team, so they are a skew-free build side for the hash joins.
    ratings = ratings.hint("shuffle_hash")
    team_ratings = ratings.selectExpr("team_id", "rating_after AS rating_before")
    opponent_ratings = ratings.selectExpr(
        "team_id AS opponent_id", "rating_after AS opponent_rating"
    )
    expected_score = (
        f"matches / (1 + pow(10, (opponent_rating - rating_before) / {ELO_SCALE}))"
    )
    return (
        team_ratings.join(
            matchups.join(opponent_ratings, "opponent_id"), "team_id", "left"
        )
        .groupBy("team_id", "rating_before")
        .agg(
            *named_columns(
                match_month="max(match_month)",
                matches="sum(matches)",
                rating_after=f"rating_before + coalesce({ELO_K_FACTOR} * sum(earned - {expected_score}) / sum(matches), 0)",
            )
        )
    )
