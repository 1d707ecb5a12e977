"""Serving-layer plans: named queries, ad hoc SQL, the data catalog, extracts and file exports."""

from pyspark.sql import DataFrame, SparkSession

from pitchledger import schemas
from pitchledger.distributed.scratch import new_scratch_path
from pitchledger.functions.expressions import (
    literal_columns,
    named_columns,
    union_by_name,
)
from pitchledger.jobs import catalog, extracts, merge, questions
from pitchledger.jobs.metrics import rebuild_metrics, refresh_metrics
from pitchledger.operators import sketches
from pitchledger.plans.reports import player_match_stats, player_season_stats
from pitchledger.plans.upkeep import create_attached_warehouse, create_copied_warehouse
from pitchledger.sources import exports
from pitchledger.sources.dataset import Dataset
from pitchledger.sources.store import TableStore
from pitchledger.sources.warehouse import EmptyWarehouseError, Warehouse

SEASON_OVERVIEW_SQL = """
    WITH per_match AS (
        SELECT match_id, count(*) AS n_players, 0 AS n_events FROM players GROUP BY match_id
        UNION ALL
        SELECT match_id, 0, count(*) FROM events GROUP BY match_id
    ), facts (competition, season, n_matches, n_players, n_events, player_goals, top_goals) AS (
        SELECT competition, season, 1, 0, 0, 0, NULL FROM matches
        UNION ALL
        SELECT competition, season, 0, n_players, n_events, 0, NULL FROM per_match JOIN matches USING (match_id)
        UNION ALL
        SELECT competition, season, 0, 0, 0, goals, NULL FROM player_match_stats
        UNION ALL
        SELECT competition, season, 0, 0, 0, 0, goals FROM player_season_stats
    )
    SELECT competition, season, sum(n_matches) AS n_matches, sum(n_players) AS n_players,
           sum(n_events) AS n_events, sum(player_goals) AS player_goals, max(top_goals) AS top_goals
    FROM facts
    GROUP BY competition, season
"""


def season_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals per competition and season, using a single SQL query over all five warehouse views."""
    warehouse = create_attached_warehouse(Dataset(spark, folder))
    rebuild_metrics(warehouse)
    return questions.run_sql(warehouse, SEASON_OVERVIEW_SQL)


def question_health_check(spark: SparkSession, folder: str) -> DataFrame:
    """Build a warehouse and check that it runs every named query and rejects two invalid requests."""
    dataset = Dataset(spark, folder)
    warehouse = create_copied_warehouse(dataset)
    rebuild_metrics(warehouse)
    min_match_id = dataset.headers.selectExpr("min(match_id)").first()[0]
    parameters = {
        "limit": 500,
        "min_shots": 5,
        "min_passes": 50,
        "min_tackles": 5,
        "match_id": min_match_id,
    }
    requests = [
        *((name, parameters) for name in questions.QUESTIONS),
        ("match_summary", {}),
        ("top_keepers", {}),
    ]
    return union_by_name(
        _try_question(warehouse, name, arguments).select(
            *literal_columns(request_no=request_no, query_name=name), "*"
        )
        for request_no, (name, arguments) in enumerate(requests, 1)
    )


def warehouse_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Write the catalog, update it after upserting the exports, and return each column's type, nulls and range."""
    dataset = Dataset(spark, folder)
    warehouse = create_attached_warehouse(dataset)
    rebuild_metrics(warehouse)
    catalog.update_catalog(warehouse)
    refresh_metrics(warehouse, change=merge.upsert_matches(warehouse, dataset.exports))
    catalog.update_catalog(warehouse)
    return catalog.read_catalog(spark, warehouse.root)


def player_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a lookup table from each name variant to the player's ID and current name, with namesake counts."""
    dataset = Dataset(spark, folder)
    store = TableStore(spark, new_scratch_path(spark, "extracts"))
    return extracts.publish_player_directory(store, dataset.headers, dataset.rosters)


def dashboard_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a rollup of player metrics with subtotals per team, season and competition."""
    store = TableStore(spark, new_scratch_path(spark, "extracts"))
    return extracts.publish_dashboard(store, player_match_stats(spark, folder))


def distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct active players per season, per competition and overall from persisted monthly sketches."""
    dataset = Dataset(spark, folder)
    store = TableStore(spark, new_scratch_path(spark, "extracts"))
    return sketches.estimate_distinct_players(
        extracts.publish_player_sketches(store, dataset.headers, dataset.events)
    )


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the season metrics as CSV and read them back."""
    output_path = new_scratch_path(spark, "csv")
    exports.write_csv(player_season_stats(spark, folder), output_path)
    return exports.read_csv(spark, output_path, schemas.PLAYER_SEASON_STATS)


def export_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write the match metrics as JSON Lines and read back the main metrics and each record's key count."""
    output_path = new_scratch_path(spark, "json")
    exports.write_json(player_match_stats(spark, folder), output_path)
    return exports.read_json(spark, output_path, schemas.PLAYER_MATCH_STATS).select(
        *("match_id", "player_id", "name", "competition", "match_date"),
        *("goals", "xg", "pass_completion_pct", "tackle_win_pct", "n_keys"),
    )


def _try_question(warehouse: Warehouse, name: str, parameters: dict) -> DataFrame:
    try:
        result_df = questions.answer_question(warehouse, name, **parameters)
    except (questions.BadRequestError, EmptyWarehouseError):
        return warehouse.spark.sql(
            "SELECT 'refused' AS status, bigint(NULL) AS n_rows, string(NULL) AS first_competition"
        )
    indexed_df = result_df.selectExpr(
        "competition", "monotonically_increasing_id() AS position"
    )
    return indexed_df.agg(
        *named_columns(
            status="'ok'",
            n_rows="count(*)",
            first_competition="min_by(competition, position)",
        )
    )
