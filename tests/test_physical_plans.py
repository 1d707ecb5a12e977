"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from pitchledger.distributed import scratch
from pitchledger.plans import analysis, intake, reports
from pitchledger.sources.dataset import Dataset
from pitchledger.sources.versions import with_content
from tests.builders import file_versions, write_dataset
from tests.compare import get_physical_plan, rows


@pytest.mark.parametrize(
    "plan",
    [
        reports.player_season_stats,
        intake.unnest_events,
        intake.schema_drift,
        analysis.possession_chains,
        analysis.expected_points,
        analysis.frequent_pass_pairs,
    ],
)
def test_core_plans_avoid_python_udfs_and_nested_loop_joins(spark, sample, plan):
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop",
        get_physical_plan(plan(spark, sample)),
    )


def test_leaderboard_prunes_columns_and_avoids_global_sort(spark, sample):
    plan = get_physical_plan(reports.top_tacklers(spark, sample))
    assert (
        "ReadSchema: struct<match_id:bigint,player_id:bigint,type:string,outcome:string>"
        in plan
    )
    assert "TakeOrderedAndProject" in plan


def test_match_lookup_pushes_filter_down_to_both_scans(spark, sample):
    plan = get_physical_plan(reports.first_corrected_match_summary(spark, sample))
    assert len(re.findall(r"PushedFilters: .*EqualTo\(match_id,\d+\)", plan)) == 2


def test_filter_on_validation_result_does_not_reparse_documents(spark, sample):
    plan = get_physical_plan(
        intake.validate_documents(spark, sample).where("NOT valid")
    )
    assert (plan.count("from_json("), plan.count("parseJson(")) == (1, 1)


def test_match_files_are_deduplicated_on_narrow_rows_before_validation(
    spark, sample, monkeypatch
):
    plans, original_write = [], scratch.write_parquet

    def spy_write(df, path, **kwargs):
        plans.append(get_physical_plan(df))
        return original_write(df, path, **kwargs)

    monkeypatch.setattr(scratch, "write_parquet", spy_write)
    validation_plan = get_physical_plan(intake.unnest_events(spark, sample))
    (dedup_plan,) = plans
    assert (
        re.search(r"Arguments: \[claim#.*row_number\(\), 1, Partial", dedup_plan)
        and "events" not in dedup_plan
    )
    assert "Window" not in validation_plan and validation_plan.count("from_json(") == 1


def test_with_content_uses_shuffled_hash_join_when_file_list_is_too_large_to_broadcast(
    spark,
):
    versions_df = spark.range(10**9).selectExpr(
        "id AS version_id", "binary(string(id)) AS content"
    )
    plan = get_physical_plan(
        with_content(
            versions_df, spark.range(10**9).selectExpr("2 * id AS version_id"), 10**9
        )
    )
    assert (
        "ShuffledHashJoin Inner BuildRight" in plan
        and "Sort" not in plan
        and "Broadcast" not in plan
    )


def test_with_content_applies_semi_join_before_shuffle_for_large_file_list(spark):
    versions_df = spark.range(900_000).selectExpr(
        "id AS version_id", "binary(string(id)) AS content"
    )
    fetched_df = with_content(
        versions_df,
        spark.range(300_001).selectExpr("2 * id AS version_id", "id"),
        300_001,
    )
    assert re.search(
        r"Exchange.*\n(.*Project.*\n)?.*BroadcastHashJoin LeftSemi",
        get_physical_plan(fetched_df),
    )
    assert fetched_df.selectExpr(
        "count(*)", "count_if(string(content) = string(2 * id))"
    ).first() == (300_001, 300_001)


@pytest.mark.parametrize(
    ("delivery", "wanted"),
    [(1, {"1": b"old", "2": b"gone"}), (None, {"1": b"new", "3": b""})],
)
def test_restore_storage_does_not_sort_file_contents(
    spark, tmp_path, monkeypatch, delivery, wanted
):
    # Synthetic file history: one file is overwritten, one is deleted, and one is added empty.
    changes = [
        (1, "1", b"old"),
        (1, "2", b"gone"),
        (2, "1", b"new"),
        (2, "2", None),
        (2, "3", b""),
    ]
    versions = file_versions(
        *(
            (delivery_no, f"raw/a/{name}", content)
            for delivery_no, name, content in changes
        )
    )
    captured = []
    monkeypatch.setattr(
        intake,
        "write_files",
        lambda df, root: captured.extend([get_physical_plan(df), rows(df)]),
    )
    intake.restore_storage(
        Dataset(spark, write_dataset(tmp_path, match_files=versions)), delivery
    )
    plan, files = captured
    assert sorted(
        (file["path"].removeprefix("raw/a/"), file["content"]) for file in files
    ) == sorted(wanted.items())
    assert "Sort" not in plan
