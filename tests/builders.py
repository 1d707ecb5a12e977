"""Builders for small test inputs. All names, matches and files are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchledger import schemas
from pitchledger.sources.dataset import MatchTables

BASE_TIMESTAMP = datetime(2025, 6, 1, tzinfo=UTC)

DATASET_SCHEMAS = {
    "match_headers": schemas.HEADERS,
    "match_rosters": schemas.ROSTERS,
    "match_events": schemas.EVENTS,
    "match_exports": schemas.EXPORTS,
    "match_files": schemas.FILE_VERSIONS,
    "source_batches": schemas.SOURCE_BATCHES,
    "load_manifest": schemas.MANIFEST,
    "archive_listing": schemas.STORAGE_LISTING,
    "load_runs": schemas.RUNS,
}


def header(match_id=1, **changes) -> dict:
    return {
        "match_id": match_id,
        "competition": "Coastal League",
        "season": "2024-2025",
        "match_date": "2024-10-05",
        "home_team_id": 1,
        "home_team_name": "Harbour Town",
        "away_team_id": 2,
        "away_team_name": "Hill Rovers",
        "score_home": 0,
        "score_away": 0,
        "corrected": False,
    } | changes


def player(player_id, **changes) -> dict:
    """Build a roster entry. Player IDs below 20 default to team 1, and the rest to team 2."""
    return {
        "player_id": player_id,
        "name": f"Player {player_id}",
        "team_id": _get_team_id(player_id),
        "position": "MF",
        "minutes": 90,
    } | changes


def make_event(event_id, player_id, event_type, outcome, **changes) -> dict:
    """Build an event whose minute and second are derived from its ID."""
    minute, second = divmod(event_id or 0, 60)
    defaults = {
        "minute": minute,
        "second": second,
        "team_id": _get_team_id(player_id),
        "x": 40.0,
        "y": 60.0,
    }
    return (
        {
            "event_id": event_id,
            "player_id": player_id,
            "type": event_type,
            "outcome": outcome,
        }
        | defaults
        | changes
    )


def with_match_id(match_id, *records: dict) -> list[dict]:
    return [{"match_id": match_id} | record for record in records]


def make_match_document(match_id=1, goals=1, **changes) -> dict:
    """Build a valid match document in which player 9 scores all ``goals`` for the home team."""
    shots = [make_event(10 + i, 9, "shot", "goal", xg=0.25) for i in range(goals)]
    return {
        "match_id": match_id,
        "competition": "Coastal League",
        "season": "2024-2025",
        "match_date": "2024-10-05",
        "home_team": {"team_id": 1, "name": "Harbour Town"},
        "away_team": {"team_id": 2, "name": "Hill Rovers"},
        "score": {"home": goals, "away": 0},
        "players": [player(8), player(9, position="FW"), player(24, position="DF")],
        "events": [
            make_event(1, 8, "pass", "complete", recipient_id=9),
            make_event(2, 24, "tackle", "lost"),
            *shots,
        ],
    } | changes


def encode(match: dict, **options) -> bytes:
    return json.dumps(match, ensure_ascii=False, **options).encode()


def make_export(export_id: int, match: dict, hours_late: float = 1) -> dict:
    exported_at = BASE_TIMESTAMP + timedelta(hours=7 * export_id)
    return {
        "export_id": export_id,
        "exported_at": exported_at,
        "received_at": exported_at + timedelta(hours=hours_late),
    } | match


def file_versions(*changes: tuple[int, str, bytes | None]) -> list[dict]:
    """Build file version records from ``(delivery, path, content)`` tuples, numbered in the order given."""
    versions = []
    for version_id, (delivery, path, content) in enumerate(changes, 1):
        batch, *folders, name = path.split("/")
        path_fields = {"batch": batch, "folder": "/".join(folders), "file_name": name}
        versions.append(
            {
                "version_id": version_id,
                "delivery": delivery,
                "modified_at": BASE_TIMESTAMP,
                "content": content,
            }
            | path_fields
        )
    return versions


def make_arrow_table(schema: StructType, records: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def match_tables(spark: SparkSession, headers=(), rosters=(), events=()) -> MatchTables:
    return MatchTables(
        make_df(spark, schemas.HEADERS, list(headers)),
        make_df(spark, schemas.ROSTERS, list(rosters)),
        make_df(spark, schemas.EVENTS, list(events)),
    )


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write a dataset folder of Parquet files. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in DATASET_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def _get_team_id(player_id: int | None) -> int:
    return 1 if (player_id or 0) < 20 else 2
