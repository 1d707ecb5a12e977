"""Tests for upserting exports, refreshing metrics, and purging and repairing the warehouse."""

from pathlib import Path

import pytest

from pitchledger import schemas
from pitchledger.jobs import merge
from pitchledger.jobs.audit import AuditError, audit_metrics
from pitchledger.jobs.extracts import DASHBOARD, publish_dashboard
from pitchledger.jobs.metrics import rebuild_metrics, refresh_metrics, update_metrics
from pitchledger.jobs.purge import PurgeSummary, purge
from pitchledger.jobs.repair import QUARANTINED_ROWS, repair_tables
from pitchledger.operators.metrics import player_match_stats, player_season_stats
from pitchledger.sources.dataset import Dataset
from pitchledger.sources.store import TableStore
from pitchledger.sources.warehouse import (
    PLAYER_MATCH_STATS,
    PLAYER_SEASON_STATS,
    Warehouse,
)
from tests.builders import make_match_document, make_export, make_df
from tests.compare import assert_matches_sql, assert_rows_equal, rows


@pytest.fixture
def data(spark, awkward) -> Dataset:
    return Dataset(spark, awkward)


@pytest.fixture
def warehouse(data, tmp_path) -> Warehouse:
    return Warehouse.attached_to(data, tmp_path / "warehouse")


def test_upsert_replaces_only_exported_matches_and_is_idempotent(data, warehouse):
    for _ in range(2):
        merge.upsert_matches(warehouse, data.exports)
        for df, query_name in zip(
            warehouse.match_tables,
            ("merged_headers", "merged_rosters", "merged_events"),
        ):
            assert_matches_sql(df, data.folder, query_name)


def test_missed_change_forces_full_metrics_rebuild(spark, data, warehouse):
    rebuild_metrics(warehouse)
    merge.upsert_matches(warehouse, data.exports)
    change = merge.upsert_matches(
        warehouse,
        make_df(
            spark, schemas.EXPORTS, [make_export(99, make_match_document(5, goals=4))]
        ),
    )
    with pytest.raises(ValueError, match="rebuild"):
        update_metrics(warehouse, change)
    assert refresh_metrics(warehouse, change=change)
    assert not refresh_metrics(warehouse, change=change)

    expected_df = player_match_stats(*warehouse.match_tables)
    assert_rows_equal(warehouse.read(PLAYER_MATCH_STATS), rows(expected_df))
    assert_rows_equal(
        warehouse.read(PLAYER_SEASON_STATS), rows(player_season_stats(expected_df))
    )


def test_purge_deletes_only_replaced_rows_from_disk(
    data, warehouse, tmp_path, monkeypatch
):
    def get_mtimes(folder) -> dict[Path, int]:
        return {
            file: file.stat().st_mtime_ns for file in Path(folder).rglob("*.parquet")
        }

    source_mtimes = get_mtimes(data.folder)
    merge.upsert_matches(warehouse, data.exports)
    merge.upsert_matches(warehouse, data.exports)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Warehouse, "_publish", lambda _: 1 / 0)
        purge(warehouse)
    assert purge(warehouse).spare_folders == []
    on_disk_df = data.spark.read.parquet(
        f"{warehouse.root}/events", recursiveFileLookup=True
    )
    for events_df in (on_disk_df, warehouse.match_tables.events):
        assert_matches_sql(events_df, data.folder, "merged_events")
    post_purge_mtimes = get_mtimes(tmp_path)
    assert (
        purge(warehouse) == PurgeSummary(0, 0, 0, [])
        and get_mtimes(tmp_path) == post_purge_mtimes
        and get_mtimes(data.folder) == source_mtimes
    )


def test_missing_or_duplicate_metrics_fail_audit(spark, warehouse):
    assert audit_metrics(spark, warehouse.root).failed == (
        "player_match_stats",
        "player_season_stats",
    )
    rebuild_metrics(warehouse)
    with warehouse.transaction():
        warehouse.append(
            PLAYER_SEASON_STATS, warehouse.read(PLAYER_SEASON_STATS).limit(2)
        )
    audit = audit_metrics(spark, warehouse.root)
    assert audit.checks.select(
        "repeated_keys", "differing_keys", "passed"
    ).collect() == [(0, 0, True), (2, 0, False)]
    with pytest.raises(AuditError, match="player_season_stats"):
        audit.raise_on_failure()


def test_repair_keeps_or_quarantines_every_row_and_is_idempotent(data, warehouse):
    assert repair_tables(warehouse) > 0 and repair_tables(warehouse) == 0
    for name, source_df, valid_df in zip(
        ("players", "events"), data.match_tables[1:], warehouse.match_tables[1:]
    ):
        quarantined_df = (
            warehouse.read(QUARANTINED_ROWS)
            .where(f"table_name = '{name}'")
            .select(f"{name}.*")
        )
        assert_rows_equal(valid_df.unionByName(quarantined_df), rows(source_df))


def test_publish_dashboard_overwrites_previous_extract(spark, data, tmp_path):
    match_stats_df = player_match_stats(*data.match_tables)
    publish_dashboard(TableStore(spark, tmp_path), match_stats_df.where("minutes = 90"))
    publish_dashboard(TableStore(spark, tmp_path), match_stats_df)
    assert_matches_sql(
        TableStore(spark, tmp_path).read(DASHBOARD), data.folder, "dashboard_rollup"
    )
