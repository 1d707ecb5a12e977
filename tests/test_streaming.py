"""Tests that streaming results are independent of micro-batch boundaries, arrival order and restarts."""

import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pitchledger import schemas
from pitchledger.sources.dataset import Dataset
from pitchledger.sources.store import TableStore
from pitchledger.sources.warehouse import MATCHES, PLAYER_SEASON_STATS, Warehouse
from pitchledger.streaming import events, exports
from pitchledger.streaming.replay import replay
from tests.builders import (
    make_arrow_table,
    make_match_document,
    encode,
    make_event,
    make_export,
    file_versions,
    make_df,
    header,
    with_match_id,
)
from tests.compare import assert_matches_sql


class StreamHarness:
    """File source that restarts a streaming job after each batch of input records."""

    def __init__(self, spark, folder: Path, schema, job):
        self.spark = spark
        self.folder = folder / "feed"
        self.schema = schema
        self.job = job
        self.folder.mkdir()

    def send(self, *records: dict) -> None:
        if records:
            file_index = len(list(self.folder.iterdir()))
            pq.write_table(
                make_arrow_table(self.schema, list(records)),
                self.folder / f"{file_index}.parquet",
            )
        stream_df = self.spark.readStream.schema(self.schema).parquet(str(self.folder))
        self.job(stream_df).trigger(availableNow=True).start().awaitTermination()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


def test_late_or_duplicate_export_does_not_overwrite_latest(spark, tmp_path, warehouse):
    harness = StreamHarness(
        spark,
        tmp_path,
        schemas.EXPORTS,
        partial(exports.merge_exports, warehouse=warehouse),
    )
    harness.send(make_export(5, make_match_document(1, goals=5)))
    harness.send(
        make_export(4, make_match_document(1, goals=4)),
        make_export(5, make_match_document(1, goals=5)),
    )
    assert warehouse.revision == 1
    assert warehouse.read(MATCHES).select("match_id", "score_home").collect() == [
        (1, 5)
    ]


def test_superseded_export_is_fully_retracted(spark, tmp_path, warehouse):
    harness = StreamHarness(
        spark,
        tmp_path,
        schemas.EXPORTS,
        partial(exports.track_season_totals, store=warehouse),
    )
    shots = [
        make_event(n, 9, "shot", "goal", xg=xg) for n, xg in enumerate([0.1, 0.2, 0.7])
    ]
    harness.send(
        make_export(1, make_match_document(1, events=shots)),
        make_export(2, make_match_document(2, events=shots[:2], competition="Cup")),
    )
    harness.send(
        make_export(3, make_match_document(1, events=[])),
        make_export(4, make_match_document(2, events=[])),
    )
    totals_df = exports.read_season_totals(warehouse).where("player_id = 9")
    assert totals_df.select(
        "competition", "matches_played", "goals", "xg"
    ).collect() == [("Coastal League", 2, 0, 0.0)]


def test_season_totals_are_correct_in_reverse_arrival_order(spark, awkward, warehouse):
    replay(
        Dataset(spark, awkward).exports,
        "-(export_id DIV 14)",
        partial(exports.track_season_totals, store=warehouse),
    )
    assert_matches_sql(
        exports.read_season_totals(warehouse), awkward, "export_season_totals"
    )


def test_deduplicates_export_redelivered_days_later(spark, tmp_path, warehouse):
    harness = StreamHarness(
        spark,
        tmp_path,
        schemas.EXPORTS,
        partial(exports.track_activity, store=warehouse),
    )
    harness.send(make_export(1, make_match_document(), hours_late=24))
    harness.send(make_export(1, make_match_document(), hours_late=500))
    assert (
        warehouse.read(exports.EXPORT_ACTIVITY)
        .select("exports", "late_exports")
        .collect()
        == [(1, 0)] * 7
    )


def test_deduplicates_goals_regardless_of_lateness(spark, tmp_path, warehouse):
    headers_df = make_df(
        spark, schemas.HEADERS, [header(1, score_home=1, score_away=1)]
    )
    harness = StreamHarness(
        spark,
        tmp_path,
        schemas.EVENTS,
        partial(events.track_live_scores, headers=headers_df, store=warehouse),
    )
    harness.send(
        *with_match_id(
            1, make_event(70, 9, "shot", "goal"), make_event(None, 9, "shot", "goal")
        )
    )
    assert warehouse.read(events.LIVE_SCORES).collect() == [(1, 1, 0, 70, False)]
    harness.send(
        *with_match_id(
            1, make_event(70, 9, "shot", "goal"), make_event(20, 24, "shot", "goal")
        )
    )
    assert warehouse.read(events.LIVE_SCORES).collect() == [(1, 1, 1, 70, True)]


@pytest.mark.parametrize("crash_after_publishing", [False, True])
def test_micro_batch_is_committed_exactly_once_after_crash(
    spark, tmp_path, warehouse, monkeypatch, crash_after_publishing
):
    original_publish = TableStore._publish

    def simulate_crash(store: TableStore) -> None:
        if crash_after_publishing:
            original_publish(store)
        raise OSError("made-up crash")

    score_mismatch_doc = make_match_document(score={"home": 7, "away": 0})
    harness = StreamHarness(
        spark,
        tmp_path,
        schemas.EXPORTS,
        partial(exports.raise_warnings, store=warehouse),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "_publish", simulate_crash)
        harness.send(make_export(1, score_mismatch_doc))
    harness.send(make_export(1, score_mismatch_doc), make_export(2, score_mismatch_doc))
    assert sorted(
        row.export_id for row in warehouse.read(exports.EXPORT_WARNINGS).collect()
    ) == [1, 2]


def test_restart_fails_when_checkpoint_is_missing(spark, tmp_path, warehouse):
    harness = StreamHarness(
        spark,
        tmp_path,
        schemas.EVENTS,
        partial(events.track_player_figures, store=warehouse),
    )
    harness.send(*with_match_id(1, make_event(1, 9, "shot", "goal")))
    shutil.rmtree(Path(warehouse.root) / "checkpoints")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        harness.send(*with_match_id(1, make_event(2, 9, "shot", "goal")))


def test_stream_uses_rocksdb_state_store(spark, tmp_path, warehouse):
    harness = StreamHarness(
        spark,
        tmp_path,
        schemas.EVENTS,
        partial(events.track_player_figures, store=warehouse),
    )
    harness.send(*with_match_id(1, make_event(1, 9, "shot", "goal")))
    assert (
        "RocksDB"
        in (Path(warehouse.root) / "checkpoints/player_figures/offsets/0").read_text()
    )
