"""Standard reports and player metrics, computed directly from the stored match tables."""

from pyspark.sql import DataFrame, SparkSession

from pitchledger.operators import competitions, leaderboards, matches, metrics
from pitchledger.sources.dataset import Dataset


def player_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count events per player and match, including players missing from the rosters and therefore from the metrics."""
    return metrics.count_player_events(Dataset(spark, folder).events)


def player_match_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute finishing, passing, tackling, dribbling and foul stats for every rostered player in every match."""
    return metrics.player_match_stats(*Dataset(spark, folder).match_tables)


def player_season_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute totals, percentages and per-90 rates for every player, competition and season."""
    return metrics.player_season_stats(player_match_stats(spark, folder))


def top_scorers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten scorers, comparing their goals with expected goals."""
    return leaderboards.top_scorers(player_match_stats(spark, folder))


def top_xg(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten players by total expected goals, subject to a minimum shot count."""
    return leaderboards.top_xg(player_match_stats(spark, folder))


def best_pass_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten players by pass completion rate, subject to a minimum pass count."""
    return leaderboards.best_pass_completion(player_match_stats(spark, folder))


def top_tacklers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten players by tackle success rate, subject to a minimum tackle count."""
    return leaderboards.top_tacklers(player_match_stats(spark, folder))


def matches_per_competition(spark: SparkSession, folder: str) -> DataFrame:
    """Count matches and declared goals per competition and season."""
    return competitions.matches_per_competition(Dataset(spark, folder).headers)


def goals_per_competition(spark: SparkSession, folder: str) -> DataFrame:
    """Compare competitions by goals, shots and mean xG per shot."""
    dataset = Dataset(spark, folder)
    return competitions.goals_per_competition(dataset.headers, dataset.events)


def corrected_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored matches that came from a corrected re-export."""
    return matches.get_corrected_match_ids(Dataset(spark, folder).headers)


def first_corrected_match_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the corrected match with the lowest id, or the match with the lowest id if none is corrected."""
    dataset = Dataset(spark, folder)
    match_id = dataset.headers.selectExpr(
        "coalesce(min(IF(corrected, match_id, NULL)), min(match_id), 0)"
    ).first()[0]
    return matches.match_summary(dataset.headers, dataset.events, match_id)


def score_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each match's declared score with its goal events, listing mismatches first."""
    dataset = Dataset(spark, folder)
    return matches.reconciliation_report(dataset.headers, dataset.events)
