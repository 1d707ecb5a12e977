"""Tests for the catalog, read-only SQL and player directory used by analysts and assistants."""

import pytest

from pitchledger.cli import main
from pitchledger.jobs.catalog import open_catalog, read_catalog, update_catalog
from pitchledger.jobs.extracts import PLAYER_DIRECTORY, publish_player_directory
from pitchledger.jobs.merge import upsert_matches
from pitchledger.jobs.questions import BadRequestError, require_read_only_query, run_sql
from pitchledger.operators.directory import find_players, build_search_key
from pitchledger.plans import serving
from pitchledger.plans.sql import statement
from pitchledger.sources.dataset import Dataset
from pitchledger.sources.store import TableStore
from pitchledger.sources.warehouse import Warehouse
from tests import compare
from tests.builders import header, with_match_id, match_tables, player
from tests.compare import assert_matches_sql, assert_rows_equal, rows

ARROW_TO_SQL_TYPES = {
    "int64": "bigint",
    "double": "double",
    "string": "string",
    "bool": "boolean",
}


@pytest.fixture
def warehouse(spark, awkward, tmp_path) -> Warehouse:
    return Warehouse.attached_to(Dataset(spark, awkward), tmp_path / "warehouse")


@pytest.mark.parametrize("dataset", ["sample", "empty"], indirect=True)
def test_catalog_plan_reports_column_stats_for_merged_tables(spark, dataset):
    merged_ctes = ", ".join(
        f"match_{name} AS ({statement(f'merged_{name}')})"
        for name in ("headers", "rosters", "events")
    )
    sources = {
        "matches": "match_headers",
        "players": "match_rosters",
        "events": "match_events",
    }
    sources |= {
        name: f"({statement(name)})"
        for name in ("player_match_stats", "player_season_stats")
    }
    expected, distinct_counts = [], {}
    for name, source in sources.items():
        table = compare.run_sql(dataset, f"WITH {merged_ctes} FROM {source}")
        for column_no, field in enumerate(table.schema, 1):
            values, data_type = (
                table[field.name].drop_null().to_pylist(),
                ARROW_TO_SQL_TYPES[str(field.type)],
            )
            column_kind, python_type = {
                "double": ("double", float),
                "string": ("text", str),
            }.get(data_type, ("integer", int))
            bounds = {
                f"{agg.__name__}_{kind}": (
                    python_type(agg(values)) if values and kind == column_kind else None
                )
                for kind in ("integer", "double", "text")
                for agg in (min, max)
            }
            column_metadata = {
                "table_name": name,
                "column_name": field.name,
                "column_no": column_no,
                "data_type": data_type,
            }
            expected.append(
                column_metadata
                | bounds
                | {"n_rows": len(table), "n_nulls": len(table) - len(values)}
            )
            distinct_counts[name, field.name] = len(set(values))
    actual = rows(serving.warehouse_catalog(spark, dataset))
    distinct_estimates = {
        (row["table_name"], row["column_name"]): row.pop("n_distinct") for row in actual
    }
    assert len(actual) == 74 and distinct_estimates == pytest.approx(
        distinct_counts, rel=0.05, abs=2
    )
    assert_rows_equal(actual, expected)


def test_new_session_resolves_tables_from_persisted_catalog(spark, awkward, warehouse):
    assert main(["catalog", warehouse.root]) == 2
    assert len(update_catalog(warehouse)) == 5 and update_catalog(warehouse) == []
    upsert_matches(warehouse, Dataset(spark, awkward).exports)
    assert update_catalog(Warehouse(spark, warehouse.root)) == [
        "matches",
        "players",
        "events",
    ]

    new_session = spark.newSession()
    assert all(
        "/catalog/" in file
        for file in read_catalog(new_session, warehouse.root).inputFiles()
    )
    row_counts = dict(
        open_catalog(new_session, warehouse.root)
        .select("table_name", "n_rows")
        .collect()
    )
    assert row_counts["events"] == new_session.table("events").count()
    assert_matches_sql(
        new_session.sql("SELECT * FROM matches"), awkward, "merged_headers"
    )


@pytest.mark.parametrize(
    "command",
    [
        "DROP VIEW matches;",
        "/* SELECT */ SET spark.sql.ansi.enabled = false",
        "CREATE TABLE copy USING parquet LOCATION '{folder}' AS SELECT * FROM matches",
        "CACHE TABLE matches",
        "INSERT OVERWRITE DIRECTORY '{folder}' USING parquet SELECT * FROM matches",
        "WITH m AS (SELECT * FROM matches) INSERT OVERWRITE DIRECTORY '{folder}' USING parquet SELECT * FROM m",
        "FROM matches INSERT OVERWRITE DIRECTORY '{folder}' USING parquet SELECT match_id",
        "FROM matches INSERT INTO a SELECT 1 INSERT INTO b SELECT 2",
        "EXECUTE IMMEDIATE 'DROP VIEW matches'",
        "BEGIN DROP VIEW matches; END",
        "WITH t AS (SELECT (SELECT TRANSFORM (1) USING 'mkdir {folder}' AS (a))) SELECT * FROM t",
    ],
)
def test_rejects_sql_with_side_effects_before_execution(warehouse, tmp_path, command):
    with pytest.raises(BadRequestError, match="only queries"):
        run_sql(warehouse, command.format(folder=tmp_path / "written"))
    assert not (tmp_path / "written").exists()


@pytest.mark.parametrize(
    "query",
    [
        "SELECT 'DROP TABLE matches' AS `insert`;",
        "-- a remark\nWITH m AS (SELECT * FROM matches) SELECT (SELECT max(x) FROM events) FROM m WHERE season = :s",
        "TABLE matches",
        "VALUES (1) UNION ALL SELECT 2",
        "FROM matches |> WHERE corrected |> SELECT match_id",
    ],
)
def test_accepts_read_only_queries(spark, query):
    require_read_only_query(spark, query)


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("  José  O'Neill-Ávila\n", "jose o neill avila"),
        ("İLKAY Søren ß_2", "ilkay søren ß 2"),
        ("ΝΊΚΟΣ", "νικος"),
        ("김 田中", "김 田中"),
        (" \\, ", ""),
    ],
)
def test_build_search_key_normalizes_names(name, key):
    assert build_search_key(name) == key


def test_find_players_matches_spelling_variants_and_namesakes(spark, tmp_path):
    # Player names are fictional.
    headers = [
        header(1, match_date="2024-01-01"),
        header(2, match_date="2024-03-01"),
        header(3),
    ]
    rosters = [
        *with_match_id(
            1,
            player(1, name="Zoë Ode"),
            player(2, name="zoe ode "),
            player(None, name="Zoe Ode"),
        ),
        *with_match_id(2, player(1, name="ZOE-ODE", minutes=0)),
        *with_match_id(3, player(1, name="Zoë Hill", team_id=7)),
        *with_match_id(4, player(3, name="Zoe Ode")),
    ]
    store = TableStore(spark, tmp_path)
    for roster_snapshot in (rosters[:1], rosters):
        publish_player_directory(
            store, *match_tables(spark, headers, roster_snapshot)[:2]
        )
    result_df = find_players(
        TableStore(spark, tmp_path).read(PLAYER_DIRECTORY), "Zóe  Ode"
    )
    assert result_df.select(
        "player_id", "name", "current_name", "current_team_id", "namesakes"
    ).collect() == [
        (1, "ZOE-ODE", "Zoë Hill", 7, 1),
        (1, "Zoë Ode", "Zoë Hill", 7, 1),
        (2, "zoe ode ", "zoe ode ", 1, 1),
    ]
    assert main(["players", str(tmp_path), "zoe hill"]) == 0
