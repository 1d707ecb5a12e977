"""Tests for successive loads from files on disk. The match data and file corruption are synthetic."""

import logging
import os
import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pitchledger import schemas
from pitchledger.distributed.scratch import ScratchSpace
from pitchledger.distributed.sizing import build_range_predicate
from pitchledger.jobs import status
from pitchledger.jobs.audit import AuditError, audit_metrics, audit_warehouse
from pitchledger.jobs.load import FailedFilesError, LoadSummary, run_load
from pitchledger.jobs.merge import upsert_matches
from pitchledger.jobs.metrics import Metrics
from pitchledger.jobs.questions import answer_question, run_sql
from pitchledger.operators.audits import count_stored_rows
from pitchledger.sources.folders import BadBatchError, FolderLanding, write_files
from pitchledger.sources.store import DamagedTableError, TableSpec
from pitchledger.sources.warehouse import MANIFEST, PLAYER_SEASON_STATS
from tests.builders import make_match_document, encode, make_event, make_export, make_df
from tests.club import PipelineHarness
from tests.compare import get_physical_plan


@pytest.fixture(scope="module")
def first_week(spark, tmp_path_factory) -> Path:
    harness = PipelineHarness(spark, tmp_path_factory.mktemp("first-week"))
    harness.deliver("raw/Coastal League/1.json", make_match_document(1, goals=1))
    harness.deliver("raw/Coastal League/2.json", make_match_document(2, goals=2))
    assert get_nonzero_counts(harness.load(metrics=Metrics.IF_STALE)) == {
        "processed": 2
    }
    return harness.root.parent


@pytest.fixture
def club(spark, first_week, tmp_path) -> PipelineHarness:
    """Return a harness with match 1 (won 1-0) and match 2 (won 2-0) loaded once and metrics built."""
    return PipelineHarness(spark, shutil.copytree(first_week, tmp_path / "club"))


def get_nonzero_counts(summary: LoadSummary) -> dict[str, int]:
    names = ("processed", "unchanged", "shadowed", "removed", "failed", "warnings")
    return {name: getattr(summary, name) for name in names if getattr(summary, name)}


def test_rerun_with_unchanged_content_writes_no_data(club):
    files_before = club.data_files()
    os.utime(club.landing / "raw/Coastal League/1.json", (1, 1))
    rerun = club.load(metrics=Metrics.IF_STALE)
    assert (rerun.run_no, get_nonzero_counts(rerun), club.data_files()) == (
        2,
        {"unchanged": 2},
        files_before,
    )
    assert (club.season_goals(), club.failed_checks()) == (3, ())


def test_whitespace_change_rewrites_only_affected_match(club):
    files_before = club.data_files()
    club.deliver(
        "raw/Coastal League/2.json", encode(make_match_document(2, goals=2), indent=2)
    )
    assert get_nonzero_counts(club.load()) == {"processed": 1, "unchanged": 1}
    new_files = [
        file
        for file in club.data_files().keys() - files_before
        if file.suffix == ".parquet"
    ]
    assert {
        match_id
        for file in new_files
        for match_id in pq.read_table(file)["match_id"].to_pylist()
    } == {2}


def test_events_are_stored_compressed_in_chronological_order(spark, tmp_path):
    harness = PipelineHarness(spark, tmp_path)
    events = [
        make_event(1, 8, "foul", "won", minute=80),
        make_event(3, 8, "foul", "won", second=5),
        make_event(2, 8, "foul", "won", second=5),
    ]
    harness.deliver("update/3.json", make_match_document(3, goals=0, events=events))
    harness.load(["update"])
    (file,) = (
        pq.ParquetFile(path) for path in (harness.root / "events").rglob("*.parquet")
    )
    assert file.read()["event_id"].to_pylist() == [2, 3, 1]
    assert file.metadata.row_group(0).column(0).compression == "ZSTD"


def test_correction_takes_precedence_until_deleted(club):
    correction = club.deliver(
        "update/any name.json",
        make_match_document(2, goals=0, events=[], competition="Cup"),
    )
    assert get_nonzero_counts(club.load(metrics=Metrics.IF_STALE)) == {
        "processed": 1,
        "unchanged": 1,
        "shadowed": 1,
    }
    assert (club.scores(), club.season_goals()) == ({1: 1, 2: 0}, 1)
    correction.unlink()
    assert get_nonzero_counts(club.load(metrics=Metrics.IF_STALE)) == {
        "processed": 1,
        "unchanged": 1,
    }
    assert (club.scores(), club.season_goals()) == ({1: 1, 2: 2}, 3)
    assert (
        club.warehouse.read(PLAYER_SEASON_STATS).where("competition = 'Cup'").isEmpty()
    )


def test_failed_files_are_quarantined_and_last_good_version_is_kept(club):
    club.deliver("raw/Coastal League/1.json", b"")
    club.deliver("update/2.json", make_match_document(2, goals=5, match_date="soon"))
    club.deliver("raw/3.json", make_match_document(3))
    club.deliver("update/3.json", make_match_document("3"))
    club.deliver("update/4.json", make_match_document(4, score={"home": 4, "away": 0}))
    summary = club.load()
    assert get_nonzero_counts(summary) == {
        "processed": 1,
        "shadowed": 2,
        "failed": 3,
        "warnings": 1,
    }
    assert club.scores() == {1: 1, 2: 2, 4: 4}
    assert sorted(
        status.quarantined_files(club.warehouse)
        .select("path", "code", "last_good_kept")
        .collect()
    ) == [
        ("raw/Coastal League/1.json", "unreadable_match_id", True),
        ("update/2.json", "bad_date", True),
        ("update/3.json", "wrong_type", False),
    ]
    with pytest.raises(FailedFilesError, match="3 file"):
        summary.raise_on_failure()


def test_match_is_removed_only_when_source_file_is_deleted(club):
    club.deliver("update/3.json", make_match_document(3, goals=3))
    club.load(metrics=Metrics.IF_STALE)
    (club.landing / "raw/Coastal League/1.json").unlink()
    assert get_nonzero_counts(club.load(["raw"], metrics=Metrics.IF_STALE)) == {
        "unchanged": 1,
        "removed": 1,
    }
    assert (club.scores(), club.season_goals(), club.failed_checks()) == (
        {2: 2, 3: 3},
        5,
        (),
    )
    shutil.rmtree(club.landing / "raw")
    shutil.rmtree(club.landing / "update")
    assert get_nonzero_counts(club.load(metrics=Metrics.IF_STALE)) == {"removed": 2}
    assert (club.scores(), club.season_goals(), club.failed_checks()) == (
        {},
        None,
        ("no_data",),
    )


def test_missing_landing_root_raises_without_deleting_data(club):
    club.landing = club.landing.with_name("elsewhere")
    with pytest.raises(FileNotFoundError, match="elsewhere"):
        club.load()
    assert club.scores() == {1: 1, 2: 2}


def test_full_refresh_drops_last_good_versions_and_resets_run_number(club):
    club.deliver("raw/Coastal League/1.json", b"{")
    summary = club.load(full_refresh=True, metrics=Metrics.IF_STALE)
    assert (summary.run_no, get_nonzero_counts(summary)) == (
        1,
        {"processed": 1, "failed": 1},
    )
    assert (club.scores(), club.season_goals()) == ({2: 2}, 2)


def test_missing_output_fails_audit_and_is_reloaded(club):
    club.deliver("raw/3.json", make_match_document(3, goals=0, events=[]))
    club.load()
    shutil.rmtree(club.root / "events")
    with pytest.raises(AuditError, match="no_data, score_mismatch"):
        audit_warehouse(club.spark, club.root).raise_on_failure()
    assert get_nonzero_counts(club.load()) == {"processed": 2, "unchanged": 1}
    assert club.failed_checks() == ()
    assert {
        row.n_players for row in status.match_inventory(club.warehouse).collect()
    } == {3}
    assert run_sql(club.warehouse, "SELECT * FROM events").count() == 7


@pytest.mark.parametrize("lost", ["replaced_keys", "player_match_stats"])
def test_corrupt_warehouse_rejects_queries_until_repaired_by_load(club, lost):
    club.deliver("update/2.json", make_match_document(2, goals=4))
    (club.landing / "raw/Coastal League/1.json").unlink()
    club.load(metrics=Metrics.IF_STALE)
    shutil.rmtree(
        club.root / lost
        if lost == "replaced_keys"
        else next((club.root / lost).iterdir())
    )
    with pytest.raises(DamagedTableError):
        answer_question(club.warehouse, "top_scorers")
    with pytest.raises(DamagedTableError):
        run_sql(club.warehouse, "SELECT * FROM player_match_stats")
    assert "lost_player_match_stats" in club.failed_checks()
    club.load(metrics=Metrics.IF_STALE)
    assert (club.scores(), club.season_goals(), club.failed_checks()) == ({2: 4}, 4, ())
    assert audit_metrics(club.spark, club.root).passed


def test_upserted_correction_is_kept_until_source_file_changes(club):
    same_counts_document = make_match_document(2, goals=2, score={"home": 5, "away": 0})
    exports_df = make_df(
        club.spark,
        schemas.EXPORTS,
        [
            make_export(1, make_match_document(1, goals=7)),
            make_export(2, same_counts_document),
        ],
    )
    upsert_matches(club.warehouse, exports_df)
    assert (get_nonzero_counts(club.load()), club.scores()) == (
        {"unchanged": 2},
        {1: 7, 2: 5},
    )
    club.deliver("raw/Coastal League/1.json", make_match_document(1, goals=3))
    assert (get_nonzero_counts(club.load()), club.scores()) == (
        {"processed": 1, "unchanged": 1},
        {1: 3, 2: 5},
    )


def test_batch_folder_precedence_follows_list_order(spark, tmp_path):
    harness = PipelineHarness(spark, tmp_path)
    folders = [
        harness.deliver(
            f"{prefix}/drop/1.json", make_match_document(1, goals=len(prefix))
        ).parent
        for prefix in ("z", "a/b")
    ]
    for batch_folders, expected_goals in [
        ([*folders, tmp_path / "missing"], 3),
        (folders[::-1], 1),
    ]:
        summary = run_load(
            FolderLanding(spark, None, list(map(str, batch_folders))), harness.warehouse
        )
        assert (get_nonzero_counts(summary), harness.season_goals()) == (
            {"processed": 1, "shadowed": 1},
            expected_goals,
        )


def test_deep_subtree_listing_is_distributed_across_tasks(spark, tmp_path):
    harness = PipelineHarness(spark, tmp_path)
    paths = {f"raw/one/deep/sub/tree/{i % 40}/{i}.json" for i in range(200)} | {
        "raw/top.json"
    }
    for path in paths:
        harness.deliver(path, b"")
    with ScratchSpace(spark, "test") as scratch:
        listing_df = FolderLanding(spark, harness.landing, ["raw"]).listing(scratch)
        listed_files = listing_df.selectExpr(
            "path", "input_file_name() AS task"
        ).collect()
    assert sorted(row.path for row in listed_files) == sorted(paths)
    assert max(Counter(row.task for row in listed_files).values()) < len(paths) / 2


def test_matches_are_range_partitioned_by_id_for_file_skipping(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("pitchledger.sources.parquet.MIN_BYTES_PER_TASK", 1)
    harness = PipelineHarness(spark, tmp_path)
    for match_id in range(40):
        harness.deliver(f"raw/{match_id}.json", make_match_document(match_id))
    harness.load(["raw"])
    ids_per_file = [
        pq.read_table(file)["match_id"].to_pylist()
        for file in (harness.root / "events").rglob("*.parquet")
    ]
    assert len(ids_per_file) > 1 and sum(sorted(ids_per_file), []) == sorted(
        sum(ids_per_file, [])
    )
    predicate = build_range_predicate(
        spark.sql("SELECT explode(array(3L, 4L, 30L)) AS match_id"),
        "match_id",
        ranges=2,
    )
    plan = get_physical_plan(
        count_stored_rows(harness.warehouse.match_tables).where(predicate)
    )
    assert (
        plan.count("PushedFilters: [")
        == plan.count("Or(And(GreaterThanOrEqual(match_id,3)")
        == 3
    )


def test_reloading_match_missing_from_all_tables_does_not_duplicate_metrics(club):
    for table in ("matches", "players", "events"):
        for file in (club.root / table).rglob("*.parquet"):
            file.unlink()
    assert get_nonzero_counts(club.load(metrics=Metrics.IF_STALE)) == {"processed": 2}
    assert club.season_goals() == 3


@pytest.mark.parametrize(
    "step",
    ["sources.warehouse.Warehouse.save_manifest", "jobs.metrics.player_season_stats"],
)
def test_interrupted_load_is_completed_by_next_run(club, monkeypatch, step):
    def interrupt(*args):
        raise InterruptedError

    club.deliver("update/2.json", make_match_document(2, goals=4))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(f"pitchledger.{step}", interrupt)
        club.load(metrics=Metrics.IF_STALE)
    assert (club.season_goals(), club.failed_checks()) == (3, ())
    club.load(metrics=Metrics.IF_STALE)
    assert (club.scores(), club.season_goals(), club.failed_checks()) == (
        {1: 1, 2: 4},
        5,
        (),
    )


def test_load_without_changes_refreshes_stale_or_missing_metrics(club):
    club.deliver("update/2.json", make_match_document(2, goals=4))
    club.load(metrics=Metrics.SKIP)
    assert club.season_goals() == 3
    club.load(metrics=Metrics.IF_STALE)
    assert club.season_goals() == 5
    shutil.rmtree(club.root / "player_season_stats")
    club.load(metrics=Metrics.IF_STALE)
    assert club.season_goals() == 5


def test_unknown_manifest_fields_are_ignored_but_version_mismatch_forces_reload(
    club, caplog
):
    warehouse = club.warehouse
    with warehouse.transaction():
        extended_manifest = TableSpec(
            MANIFEST.name, schemas.struct(MANIFEST.schema, remark=schemas.STRING)
        )
        warehouse.overwrite(
            extended_manifest,
            warehouse.read(MANIFEST).selectExpr("*", "'new' AS remark"),
        )
    assert get_nonzero_counts(club.load()) == {"unchanged": 2}
    with warehouse.transaction():
        warehouse.properties["manifest_version"] = 41
    summary = club.load()
    assert (summary.run_no, get_nonzero_counts(summary), club.failed_checks()) == (
        1,
        {"processed": 2},
        (),
    )
    assert "manifest of version 41" in caplog.text


def test_file_modified_during_load_is_deferred_to_next_run(club):
    class ConcurrentWriteLanding(FolderLanding):
        def fetch(self, *args):
            club.deliver("raw/Coastal League/1.json", make_match_document(2, goals=9))
            return super().fetch(*args)

    club.deliver("raw/Coastal League/1.json", make_match_document(1, goals=6))
    summary = run_load(
        ConcurrentWriteLanding(club.spark, club.landing, ["raw"]),
        club.warehouse,
        metrics=Metrics.SKIP,
    )
    assert (get_nonzero_counts(summary), club.scores()) == (
        {"unchanged": 1, "failed": 1},
        {1: 1, 2: 2},
    )


def test_scan_finds_each_json_file_once(club, caplog):
    for path in (
        "update/a/b/c/_1.json",
        "update/.2.json",
        "update/x.json/3.json",
        "update/4.JSON",
        "other/5.json",
    ):
        club.deliver(path, b"")
    with caplog.at_level(logging.WARNING):
        scan_df = FolderLanding(
            club.spark, club.landing, ["update", "raw", "late", "update/"]
        ).scan()
    assert dict(scan_df.select("path", "batch_rank").collect()) == {
        "raw/Coastal League/1.json": 2,
        "raw/Coastal League/2.json": 2,
        "update/a/b/c/_1.json": 4,
        "update/.2.json": 4,
        "update/x.json/3.json": 4,
    }
    assert scan_df.count() == 5 and "late" in caplog.text


def test_inventory_replaces_directory_listing(club):
    club.deliver("raw/3.json", make_match_document(3, goals=3))
    club.deliver("raw/not listed yet.json", make_match_document(4))
    paths = ["raw/3.json", "raw/gone.json", "raw/notes.txt", "raw_old/3.json"]
    inventory_df = club.spark.createDataFrame(
        [(path,) for path in paths], "source_path string"
    )
    summary = run_load(
        FolderLanding(club.spark, club.landing, ["raw"], inventory_df),
        club.warehouse,
        metrics=Metrics.SKIP,
    )
    assert (get_nonzero_counts(summary), club.scores()) == (
        {"processed": 1, "failed": 1},
        {1: 1, 2: 2, 3: 3},
    )


@pytest.mark.parametrize(
    "batches", [["raw", "raw/cups"], ["../raw"], ["/data/raw"], ["."]]
)
def test_batches_must_be_non_overlapping_subfolders_of_root(club, batches):
    with pytest.raises(BadBatchError):
        club.load(batches)


def test_write_files_rejects_path_traversal_and_existing_destination(spark, tmp_path):
    traversal_df = spark.sql(
        "SELECT 'raw/../../x.json' AS path, binary('{}') AS content"
    )
    with pytest.raises(Exception, match="leads out of the storage"):
        write_files(traversal_df, tmp_path / "new")
    with pytest.raises(FileExistsError):
        write_files(traversal_df, tmp_path)


def test_write_files_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    files_df = spark.range(100, numPartitions=1).selectExpr(
        "concat('raw/', id, '.json') AS path",
        "binary(rpad(string(id), 200000)) AS content",
    )
    original_map_in_arrow = type(files_df).mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > 4_000_000:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def checked_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(files_df), "mapInArrow", checked_map_in_arrow)
    conf_before = spark.conf.getAll
    write_files(files_df, tmp_path / "new")
    assert [file.stat().st_size for file in (tmp_path / "new/raw").iterdir()] == [
        200_000
    ] * 100
    assert spark.conf.getAll == conf_before
