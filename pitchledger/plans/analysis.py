"""Team, match and scouting analyses over the stored match tables."""

from pyspark.sql import DataFrame, SparkSession

from pitchledger.operators import (
    competitions,
    matches,
    passing,
    players,
    sequences,
    styles,
    teams,
    transfers,
    zones,
)
from pitchledger.operators.expected_points import (
    compute_expected_points as result_probabilities,
)
from pitchledger.operators.plus_minus import compute_player_plus_minus as ridge_ratings
from pitchledger.plans.reports import player_match_stats, player_season_stats
from pitchledger.sources.dataset import Dataset


def team_match_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute attacking and defensive stats per team and match."""
    dataset = Dataset(spark, folder)
    return matches.compute_team_match_stats(dataset.headers, dataset.events)


def match_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the running score and cumulative expected goals at each shot of every match."""
    dataset = Dataset(spark, folder)
    return matches.build_match_timeline(dataset.headers, dataset.events)


def expected_points(spark: SparkSession, folder: str) -> DataFrame:
    """Compute result probabilities and expected points from each match's shots."""
    dataset = Dataset(spark, folder)
    return result_probabilities(dataset.headers, dataset.events)


def league_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the standings for every competition and season."""
    return teams.build_league_table(Dataset(spark, folder).headers)


def team_elo(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's monthly Elo rating across all competitions."""
    return teams.compute_elo_ratings(Dataset(spark, folder).headers)


def team_strengths(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Colley ratings, which put all teams of a season on one scale adjusted for strength of schedule."""
    return teams.compute_colley_ratings(Dataset(spark, folder).headers)


def transfer_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of clubs that share players within a season."""
    dataset = Dataset(spark, folder)
    return transfers.find_transfer_components(dataset.headers, dataset.rosters)


def xg_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the supplier's expected goals with actual goals, per competition."""
    dataset = Dataset(spark, folder)
    return competitions.compute_xg_calibration(dataset.headers, dataset.events)


def xg_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quantiles of shot xG per competition and season."""
    dataset = Dataset(spark, folder)
    return competitions.compute_xg_quantiles(dataset.headers, dataset.events)


def player_form(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each player's stats over a rolling window of five appearances."""
    return players.compute_player_form(player_match_stats(spark, folder))


def player_team_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Build each player's club history, including loans and returns."""
    dataset = Dataset(spark, folder)
    return players.compute_player_team_spells(dataset.headers, dataset.rosters)


def player_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute percentile ranks of each player's per-90 rates within the competition and season."""
    return players.compute_player_percentiles(player_season_stats(spark, folder))


def similar_players(spark: SparkSession, folder: str) -> DataFrame:
    """Find each player's five nearest neighbors by playing style."""
    return styles.find_similar_players(
        styles.build_style_profiles(Dataset(spark, folder).events)
    )


def progressive_passes(spark: SparkSession, folder: str) -> DataFrame:
    """Count progressive passes and passes into the final third per player season."""
    dataset = Dataset(spark, folder)
    return sequences.count_progressive_passes(dataset.headers, dataset.events)


def chance_creation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute key passes, assists and expected assists per player season."""
    dataset = Dataset(spark, folder)
    return sequences.compute_chance_creation(dataset.headers, dataset.events)


def possession_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Split every match into chains of uninterrupted possession by one team."""
    return sequences.build_possession_chains(Dataset(spark, folder).events)


def pitch_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Build heat maps of each team's event and success counts by pitch zone."""
    return zones.aggregate_pitch_zones(Dataset(spark, folder).events)


def expected_threat(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the probability that possession in a zone leads to a goal, per competition."""
    dataset = Dataset(spark, folder)
    return zones.compute_expected_threat(dataset.headers, dataset.events)


def pass_network(spark: SparkSession, folder: str) -> DataFrame:
    """Build the passer-to-recipient network, with pass origins, per team and season."""
    dataset = Dataset(spark, folder)
    return passing.pass_network(dataset.headers, dataset.events)


def pass_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each player's centrality in their team's pass network."""
    dataset = Dataset(spark, folder)
    return passing.compute_pass_centrality(dataset.headers, dataset.events)


def frequent_pass_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent passing combinations in the whole event history."""
    return passing.find_frequent_pass_pairs(Dataset(spark, folder).events)


def player_plus_minus(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each player's effect on goal margin, adjusted for teammates and opponents. Requires no event data."""
    dataset = Dataset(spark, folder)
    return ridge_ratings(dataset.headers, dataset.rosters)


def player_action_values(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the expected threat added or lost through passes and dribbles, per player season."""
    dataset = Dataset(spark, folder)
    return zones.compute_player_action_values(dataset.headers, dataset.events)
