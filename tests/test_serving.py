"""Tests for named queries, file exports, compaction and the CLI."""

import csv
import json
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from pitchledger import schemas
from pitchledger.cli import main
from pitchledger.jobs import questions
from pitchledger.jobs.compaction import compact
from pitchledger.plans import serving
from pitchledger.plans.sql import statement
from pitchledger.sources import exports
from pitchledger.sources.dataset import Dataset
from pitchledger.sources.seasons import read_by_season
from pitchledger.sources.warehouse import EmptyWarehouseError, Warehouse
from tests.awkward import NAMES
from tests.builders import (
    make_match_document,
    encode,
    make_export,
    make_df,
    write_dataset,
)
from tests.compare import assert_rows_equal, run_sql

PEOPLE_SCHEMA = schemas.struct(name=schemas.STRING, rate=schemas.DOUBLE)
EDGE_CASE_PEOPLE = [{"name": name, "rate": None} for name in NAMES] + [
    {"name": None, "rate": 0.0005}
]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> str:
    """Load two valid files and a synthetic malformed one through the CLI, and return the warehouse path."""
    folder = tmp_path_factory.mktemp("club")
    (folder / "raw").mkdir()
    for name, content in {
        "1": encode(make_match_document(1, goals=2)),
        "2": encode(make_match_document(2, goals=1)),
        "3": b"{",
    }.items():
        (folder / "raw" / f"{name}.json").write_bytes(content)
    assert (
        main(
            ["load", str(folder / "warehouse"), str(folder), "raw", "--delivery", "12"]
        )
        == 1
    )
    return str(folder / "warehouse")


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        (["ask", "top_scorers", "--limit", "1"], "Player 9"),
        (["ask", "match_summary", "--match-id", "1"], "Harbour Town 2-0 Hill Rovers"),
        (["sql", "SELECT concat(count(*), ' events') FROM events"], "7 events"),
        (["status"], "total_events"),
        (["runs"], "|12"),
        (["failures"], "raw/3.json"),
        (["warnings"], "detail"),
        (["audit"], "stored_not_owned"),
        (["metrics"], "player_season_stats: 3 rows"),
        (["audit", "--metrics"], "differing_keys"),
        (["tidy"], "/player_match_stats/part-"),
        (["repair"], "quarantined: 0"),
        (["publish", "--delivery", "12"], "published: 3"),
        (["publish", "--delivery", "12"], "published: 0"),
    ],
)
def test_commands(loaded, capsys, command, shown):
    assert main([command[0], loaded, *command[1:]]) == 0
    assert shown in capsys.readouterr().out


def test_exit_codes_distinguish_bad_requests_from_audit_failures(
    loaded, tmp_path, capsys
):
    assert main(["ask", loaded, "top_keepers"]) == 2
    assert "top_scorers" in capsys.readouterr().err
    assert main(["ask", loaded, "match_summary"]) == 2
    assert main(["sql", loaded, "SELECT * FROM nowhere"]) == 2
    assert main(["ask", str(tmp_path), "top_xg"]) == 2
    assert main(["audit", str(tmp_path)]) == 1


def test_preview_accepts_separate_folders_or_inventory(spark, loaded, tmp_path, capsys):
    landing = Path(loaded).parent
    assert (
        main(
            [
                "preview",
                str(tmp_path / "new"),
                str(landing / "raw"),
                str(tmp_path / "late"),
                "--separate",
            ]
        )
        == 0
    )
    assert f"file:{landing}/raw/1.json" in capsys.readouterr().out
    data = Dataset(
        spark,
        write_dataset(
            tmp_path / "data", archive_listing=[{"source_path": "raw/2.json"}]
        ),
    )
    inventory_args = ["--inventory", data.path("archive_listing")]
    assert (
        main(["preview", str(tmp_path / "new"), str(landing), "raw", *inventory_args])
        == 0
    )
    assert capsys.readouterr().out.count(".json") == 1
    assert main(["preview", loaded, str(landing)]) == 2


def test_restores_archived_delivery_byte_for_byte(spark, tmp_path):
    # The contents are arbitrary bytes; they do not need to be valid match documents.
    deliveries = {
        1: {"a.json": b"\xff", "b.json": b"", "c.json": b"\xff"},
        2: {"a.json": b"", "b.json": b"new"},
    }
    archive = str(tmp_path / "archive")
    for delivery, files in deliveries.items():
        (tmp_path / f"week{delivery}/raw").mkdir(parents=True)
        for name, content in files.items():
            (tmp_path / f"week{delivery}/raw" / name).write_bytes(content)
        assert (
            main(
                [
                    "archive",
                    archive,
                    str(tmp_path / f"week{delivery}"),
                    "raw",
                    "--delivery",
                    str(delivery),
                ]
            )
            == 0
        )
    assert (
        main(["archive", archive, str(tmp_path / "week1"), "raw", "--delivery", "2"])
        == 2
    )
    assert sorted(pq.read_table(f"{archive}/contents")["content"].to_pylist()) == [
        b"",
        b"new",
        b"\xff",
    ]
    for delivery, files in deliveries.items():
        assert (
            main(
                [
                    "restore",
                    archive,
                    str(tmp_path / f"back{delivery}"),
                    "--delivery",
                    str(delivery),
                ]
            )
            == 0
        )
        assert {
            file.name: file.read_bytes()
            for file in (tmp_path / f"back{delivery}/raw").iterdir()
        } == files


def test_preview_does_not_modify_warehouse(loaded, capsys):
    before = sorted(Path(loaded).rglob("*"))
    assert main(["preview", loaded, str(Path(loaded).parent), "raw"]) == 0
    assert "unreadable" in capsys.readouterr().out
    assert sorted(Path(loaded).rglob("*")) == before


def test_merges_exports_and_prunes_matches_missing_from_listing(
    spark, loaded, tmp_path, capsys
):
    root = str(shutil.copytree(loaded, tmp_path / "warehouse"))
    tables = {
        "match_exports": [make_export(1, make_match_document(7, goals=5))],
        "archive_listing": [{"source_path": "raw/1.json"}],
    }
    data = Dataset(spark, write_dataset(tmp_path / "data", **tables))
    assert main(["merge", root, data.path("match_exports")]) == 0
    assert main(["prune", root, data.path("match_exports")]) == 2
    assert main(["prune", root, data.path("archive_listing")]) == 0
    assert capsys.readouterr().out == "merged: 1\nremoved: 1\n"
    assert (
        questions.answer_question(Warehouse(spark, root), "top_scorers").first().goals
        == 7
    )


def test_exports_query_result_to_csv(loaded, tmp_path):
    assert (
        main(["ask", loaded, "matches_per_competition", "--csv", str(tmp_path / "out")])
        == 0
    )
    (file,) = (tmp_path / "out").glob("*.csv")
    assert (
        file.read_text()
        == "competition,season,matches,total_goals\nCoastal League,2024-2025,2,3\n"
    )


@pytest.mark.parametrize(
    "parameters",
    [
        {"limit": "1; DROP TABLE events"},
        {"limit": -1},
        {"limit": 10**9},
        {"min_shot": 3},
        {"limit": True},
    ],
)
def test_rejects_invalid_or_unknown_parameters(spark, loaded, parameters):
    with pytest.raises(questions.BadRequestError):
        questions.answer_question(Warehouse(spark, loaded), "top_xg", **parameters)


def test_parameter_binding_prevents_sql_injection(spark, loaded):
    sql = "SELECT count(*) FROM players WHERE name = :name"
    counts = [
        questions.run_sql(Warehouse(spark, loaded), sql, name=name).first()[0]
        for name in ("Player 9", "' OR ''='")
    ]
    assert counts == [2, 0]


def test_registers_views_only_for_existing_tables(spark, loaded, awkward, tmp_path):
    questions.register_views(Warehouse(spark, loaded))
    without_metrics = Warehouse.attached_to(
        Dataset(spark, awkward), tmp_path / "attached"
    )
    with pytest.raises(AnalysisException):
        questions.run_sql(without_metrics, "SELECT * FROM player_match_stats")
    with pytest.raises(questions.BadRequestError, match="metrics"):
        questions.answer_question(without_metrics, "top_scorers")
    with pytest.raises(EmptyWarehouseError):
        questions.run_sql(Warehouse(spark, tmp_path / "empty"), "SELECT 1")


def test_health_check_forwards_parameters(spark, awkward):
    thresholds = {
        "shots >= 3": "shots >= 5",
        "passes >= 30": "passes >= 50",
        "tackles >= 10": "tackles >= 5",
    }
    rewrites = thresholds | {"LIMIT 10": "LIMIT 500", "corrected DESC, ": ""}
    aliases = {
        "match_summary": "first_corrected_match_summary",
        "data_quality_goals_vs_score": "score_reconciliation",
    }
    expected = []
    for number, name in enumerate(questions.QUESTIONS, 1):
        sql = statement(aliases.get(name, name))
        for old, new in rewrites.items():
            sql = sql.replace(old, new)
        result = run_sql(awkward, sql)
        expected.append(
            (number, name, "ok", result.num_rows, result["competition"][0].as_py())
        )
    expected += [
        (9, "match_summary", "refused", None, None),
        (10, "top_keepers", "refused", None, None),
    ]
    assert serving.question_health_check(spark, awkward).collect() == expected


def test_csv_round_trips_and_parses_with_standard_reader(spark, tmp_path):
    folder = tmp_path / "csv"
    exports.write_csv(make_df(spark, PEOPLE_SCHEMA, EDGE_CASE_PEOPLE), str(folder))
    assert_rows_equal(
        exports.read_csv(spark, str(folder), PEOPLE_SCHEMA), EDGE_CASE_PEOPLE
    )
    names = []
    for file in folder.glob("*.csv"):
        with file.open(newline="", encoding="utf-8") as lines:
            names += [row["name"] for row in csv.DictReader(lines, strict=True)]
    assert sorted(names) == sorted([*NAMES, ""])


def test_json_writes_explicit_nulls_and_unescaped_unicode(spark, tmp_path):
    folder = tmp_path / "json"
    exports.write_json(make_df(spark, PEOPLE_SCHEMA, EDGE_CASE_PEOPLE), str(folder))
    text = "".join(file.read_text(encoding="utf-8") for file in folder.glob("*.json"))
    assert '{"name":"Ðóra 🙂","rate":null}' in text
    assert_rows_equal(
        [json.loads(line) for line in text.splitlines()], EDGE_CASE_PEOPLE
    )


def test_compaction_sorts_events_and_enables_partition_pruning(
    spark, awkward, tmp_path
):
    tables = Dataset(spark, awkward).match_tables
    compact(tables, str(tmp_path))
    for file in (tmp_path / "match_events").rglob("*.parquet"):
        sort_keys = [
            (row["match_id"] or 0, row["minute"], row["second"])
            for row in pq.ParquetFile(file).read().to_pylist()
            if row["season"]
        ]
        assert sort_keys == sorted(sort_keys)
    partition_dirs = [
        path.name.lower() for path in (tmp_path / "match_headers").glob("*=*")
    ]
    assert (
        len(set(partition_dirs))
        == tables.headers.select("competition").distinct().count()
    )

    season_df = read_by_season(
        spark,
        str(tmp_path / "match_headers"),
        schemas.HEADERS,
        "Coastal League",
        "02024",
    )
    assert sorted(season_df.collect()) == sorted(
        tables.headers.where(
            "competition = 'Coastal League' AND season = '02024'"
        ).collect()
    )
    assert (
        len(
            {
                Path(row[0]).parent
                for row in season_df.selectExpr("input_file_name()").collect()
            }
        )
        == 1
    )
