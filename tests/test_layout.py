"""Tests that the warehouse layout avoids shuffles, prunes partitions and row groups, and limits disk usage."""

import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from pitchledger import schemas
from pitchledger.jobs import bucketing, metrics
from pitchledger.jobs.audit import audit_metrics
from pitchledger.jobs.bucketing import bucket_matches
from pitchledger.jobs.merge import upsert_matches
from pitchledger.jobs.metrics import rebuild_metrics, update_metrics
from pitchledger.jobs.purge import purge
from pitchledger.jobs.questions import answer_question
from pitchledger.jobs.repair import repair_tables
from pitchledger.session import with_settings
from pitchledger.sources import warehouse as warehouse_module
from pitchledger.sources.buckets import BucketSpec
from pitchledger.sources.dataset import Dataset
from pitchledger.sources.warehouse import (
    EVENTS,
    MATCH_TABLES,
    MATCHES,
    PLAYER_MATCH_STATS,
    Warehouse,
)
from tests.builders import (
    make_arrow_table,
    make_match_document,
    make_event,
    make_export,
    make_df,
    with_match_id,
    write_dataset,
)
from tests.compare import assert_matches_sql, assert_rows_equal, get_physical_plan, rows

# Simulate large tables: disable automatic broadcast joins and stop AQE from coalescing a shuffle into one task.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def data(spark, awkward) -> Dataset:
    return Dataset(spark, awkward)


@pytest.fixture
def warehouse(data, tmp_path) -> Warehouse:
    return Warehouse.attached_to(data, tmp_path / "a warehouse [1]")


def get_shuffle_keys(plan: str) -> list[str]:
    return re.findall(r"Arguments: hashpartitioning\((\w+)", plan)


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows output by the Parquet scans after row group pruning."""
    with with_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        assert df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def test_bucketed_folder_supports_appends_without_leaking_catalog_tables(
    spark, tmp_path
):
    bucket_spec = BucketSpec(3, ["id"])
    df = spark.range(20)
    folder = tmp_path / "it's [100%]"
    bucket_spec.append(bucket_spec.arrange(df), folder)
    snapshot_df = bucket_spec.read(spark, df.schema, folder)
    bucket_spec.append(bucket_spec.arrange(df), folder)
    counts_df = bucket_spec.read(spark, df.schema, folder).groupBy("id").count()
    assert snapshot_df.count() == 20 and dict(counts_df.collect()) == dict.fromkeys(
        range(20), 2
    )
    assert not get_shuffle_keys(
        get_physical_plan(counts_df)
    ) and not spark.catalog.listTables(pattern="buckets*")


def test_match_metrics_rebuild_from_buckets_without_shuffle(
    spark, data, warehouse, monkeypatch
):
    plans = []
    original_write = warehouse_module.write_parquet

    def spy_write(df, path, *args, **kwargs):
        if Path(path).parent.name == PLAYER_MATCH_STATS.name:
            plans.append(get_physical_plan(df))
        return original_write(df, path, *args, **kwargs)

    monkeypatch.setattr(warehouse_module, "write_parquet", spy_write)
    assert (
        bucket_matches(warehouse, 3)
        == Warehouse(spark, warehouse.root).bucket_count
        == 3
    )
    with with_settings(spark, LARGE_TABLE_CONF):
        rebuild_metrics(warehouse)
        assert "match_id" not in get_shuffle_keys(
            get_physical_plan(answer_question(warehouse, "goals_per_competition"))
        )
    assert "SortMergeJoin" in plans[0] and "Exchange" not in plans[0]
    assert_matches_sql(
        warehouse.read(PLAYER_MATCH_STATS), data.folder, "player_match_stats"
    )


def test_repair_preserves_bucketing_and_matches_unbucketed_result(
    data, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(bucketing, "MIN_OVERSIZED_ROWS", 1)
    unbucketed = Warehouse.attached_to(data, tmp_path / "plain")
    bucket_matches(warehouse, 8)
    assert repair_tables(warehouse) == repair_tables(unbucketed) > 0
    assert (warehouse.bucket_count, unbucketed.bucket_count) == (8, 0)
    for table in (*MATCH_TABLES, PLAYER_MATCH_STATS):
        assert_rows_equal(warehouse.read(table), rows(unbucketed.read(table)))


def test_bucketing_handles_skewed_matches_upserts_and_purges(
    spark, data, warehouse, monkeypatch
):
    monkeypatch.setattr(bucketing, "MIN_OVERSIZED_ROWS", 1)
    bucket_matches(warehouse, 8)
    largest_match = (
        data.events.groupBy("match_id")
        .count()
        .orderBy("count", ascending=False)
        .first()
    )
    bucketed_count, unbucketed_count = (
        part.events.where(f"match_id = {largest_match[0]}").count()
        for part in warehouse.match_slices
    )
    assert (bucketed_count, unbucketed_count) == (0, largest_match[1])

    upsert_matches(warehouse, data.exports)
    with with_settings(spark, LARGE_TABLE_CONF):
        rebuild_metrics(warehouse)
    assert_matches_sql(
        warehouse.read(PLAYER_MATCH_STATS), data.folder, "merged_match_stats"
    )
    assert purge(warehouse).freed_bytes > 0 and warehouse.bucket_count == 8
    assert not any(map(warehouse.hides_rows, MATCH_TABLES))
    assert_matches_sql(warehouse.read(EVENTS), data.folder, "merged_events")


@pytest.mark.parametrize("is_large", [False, True])
def test_incremental_update_prunes_unaffected_metric_partitions(
    spark, tmp_path, monkeypatch, is_large
):
    def upsert(*matches: dict):
        return upsert_matches(
            warehouse,
            make_df(
                spark, schemas.EXPORTS, [make_export(1, match) for match in matches]
            ),
        )

    if is_large:
        monkeypatch.setattr(metrics, "ROSTER_BYTES_PER_GROUP", 1)
    warehouse = Warehouse(spark, tmp_path)
    upsert(
        *(
            make_match_document(n, season=str(2020 + n % 4), competition=f"Cup {n % 3}")
            for n in range(24)
        )
    )
    rebuild_metrics(warehouse)
    update_metrics(
        warehouse,
        upsert(make_match_document(3, goals=2, season="2023", competition="Cup 0")),
    )

    def is_unaffected(file: Path) -> bool:
        file_rows = pq.read_table(file).to_pylist()
        return not any(
            row["season"] < "2022" and (row["competition"] == "Cup 0" or not is_large)
            for row in file_rows
        )

    unaffected_files = {
        file: file.read_bytes()
        for file in filter(
            is_unaffected, tmp_path.glob("player_match_stats/**/*.parquet")
        )
    }
    assert len({file.parent.name for file in unaffected_files}) == (
        10 if is_large else 2
    )
    # Corrupt the unaffected files so that any attempt to read them fails.
    for file, content in unaffected_files.items():
        file.write_bytes(bytes(len(content)))
    with with_settings(spark, LARGE_TABLE_CONF):
        affected_df = update_metrics(
            warehouse,
            upsert(make_match_document(0, goals=5, season="2021", competition="Cup 0")),
        )
    for file, content in unaffected_files.items():
        file.write_bytes(content)
    assert {row["season"] for row in affected_df.collect()} == {"2020", "2021"}
    assert audit_metrics(spark, tmp_path).passed


def test_lookup_prunes_most_row_groups_without_range_partitioning(
    spark, sample, tmp_path
):
    warehouse = Warehouse.attached_to(Dataset(spark, sample), tmp_path)
    warehouse.rewrite({MATCHES: warehouse.read(MATCHES).repartition(8, "match_id")})
    with with_settings(spark, LARGE_TABLE_CONF):
        assert repair_tables(warehouse)
    (match_id,) = (
        warehouse.read(EVENTS).selectExpr("percentile_approx(match_id, 0.5)").first()
    )
    for table in (EVENTS, MATCHES):
        file_glob = f"'{tmp_path}/{table.name}/*/*.parquet'"
        in_range = f"path_in_schema = 'match_id' AND {match_id} BETWEEN stats_min::BIGINT AND stats_max::BIGINT"
        min_max_row_count = duckdb.sql(
            f"SELECT sum(num_values) FROM parquet_metadata({file_glob}) WHERE {in_range}"
        )
        assert (
            3
            * count_scanned_rows(warehouse.read(table).where(f"match_id = {match_id}"))
            < min_max_row_count.fetchall()[0][0]
        )
    excluded_row_groups = duckdb.sql(
        f"FROM parquet_bloom_probe({file_glob}, 'match_id', {match_id}) WHERE bloom_filter_excludes"
    )
    assert len(excluded_row_groups.fetchall()) == 7


def test_purge_of_reopened_warehouse_lists_obsolete_folders_without_deleting_them(
    spark, data, tmp_path
):
    upsert_matches(Warehouse.copied_from(data, tmp_path), data.exports)
    parents = ("matches", "players", "events", "replaced_keys")
    old_folders = {
        folder for parent in parents for folder in tmp_path.glob(f"{parent}/*")
    }
    summary = purge(Warehouse(spark, tmp_path))
    assert {
        Path(folder.removeprefix("file:")) for folder in summary.spare_folders
    } == old_folders
    assert summary.freed_bytes == 0 < summary.written_bytes and "freed nothing" in str(
        summary
    )
    assert summary.spare_bytes == sum(
        file.stat().st_size
        for folder in old_folders
        for file in folder.glob("*.parquet")
    )
    (current_folder,) = set(tmp_path.glob("events/*")) - old_folders
    assert_matches_sql(
        spark.read.parquet(str(current_folder)), data.folder, "merged_events"
    )


def test_match_metrics_are_clustered_by_competition_and_season(spark, warehouse):
    with with_settings(spark, LARGE_TABLE_CONF):
        rebuild_metrics(warehouse)
    files = Path(warehouse.root, PLAYER_MATCH_STATS.name).rglob("*.parquet")
    keys_per_file = [
        {(row["competition"], row["season"]) for row in pq.read_table(file).to_pylist()}
        for file in files
    ]
    assert sum(map(len, keys_per_file)) == len(set().union(*keys_per_file)) > 1


def test_copy_limits_events_sorted_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("pitchledger.sources.parquet.MIN_BYTES_PER_TASK", 1)
    monkeypatch.setattr(
        "pitchledger.sources.parquet.MAX_BYTES_PER_SORT", 2_048, raising=False
    )
    data = Dataset(spark, write_dataset(tmp_path / "data"))
    events = make_arrow_table(
        schemas.EVENTS,
        with_match_id(1, *(make_event(n, 9, "pass", "complete") for n in range(4_000))),
    )
    pq.write_table(events, data.path("match_events"), row_group_size=1_000)
    Warehouse.copied_from(data, tmp_path / "copy")
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("copy/events/*/*.parquet")
    ]
    assert list(filter(None, row_counts)) == [1_000] * 4


@pytest.mark.parametrize("most_broadcast", [0, 1_000_000])
def test_incremental_update_aggregates_seasons_before_shuffle(
    spark, data, warehouse, monkeypatch, most_broadcast
):
    plans, original_append = [], warehouse.append

    def spy_append(table, df, *args):
        plans.append(get_physical_plan(df))
        return original_append(table, df, *args)

    rebuild_metrics(warehouse)
    change = upsert_matches(warehouse, data.exports)
    monkeypatch.setattr(metrics, "MAX_BROADCAST_ROWS", most_broadcast, raising=False)
    monkeypatch.setattr(warehouse, "append", spy_append)
    with with_settings(spark, LARGE_TABLE_CONF):
        update_metrics(warehouse, change)
    (plan,) = plans
    assert "SortMergeJoin LeftSemi" not in plan[plan.index("SortAggregate") :]
    assert audit_metrics(spark, warehouse.root).passed
