"""Tests that the distributed code paths for groups too large for one task match the single-task results."""

import random
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from pitchledger.distributed import sizing
from pitchledger.distributed.components import connected_components
from pitchledger.distributed.linear import solve_linear
from pitchledger.distributed.neighbours import nearest_neighbours
from pitchledger.distributed.ordered import OrderedGroups, with_group_ranks
from pitchledger.distributed.pagerank import pagerank
from pitchledger.distributed.scratch import ScratchSpace, get_checkpoint_dir
from pitchledger.distributed.skew import skew_join, replicate_rows
from tests.compare import assert_rows_equal, get_physical_plan, rows


def table(spark, columns: str, values: list[tuple]):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns.split(), row)) for row in values])
    )


def test_scratch_tables_are_written_to_checkpoint_dir_and_cleaned_up(spark):
    with ScratchSpace(spark, "test") as scratch:
        file, *_ = scratch.keep(spark.range(3)).inputFiles()
        path = Path(file.removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("listed_groups", [1, 1000])
def test_sliced_windows_match_native_window_functions(
    spark, tiny_windows, monkeypatch, listed_groups
):
    monkeypatch.setattr(sizing, "MAX_LISTED_GROUPS", listed_groups)
    rng = random.Random(1)
    values = [
        (
            rng.choice(["hot", "hot", None, "warm", f"cold {n % 30}"]),
            rng.choice([None, n]),
            n % 9,
        )
        for n in range(200)
    ]
    df = table(spark, "key at value", values + [("hot", 5, 5)] * 100)
    groups = OrderedGroups.of(df, ["key"], ["at", "value"])
    windowed = groups.with_adjacent(before="lag(at)", after="lead(at)").with_trailing(
        40, recent="sum(value)"
    )

    over_clause = "OVER (PARTITION BY key ORDER BY at, value"
    expected_df = df.selectExpr(
        "*",
        f"lag(at) {over_clause}) AS before",
        f"lead(at) {over_clause}) AS after",
        f"sum(value) {over_clause} ROWS 39 PRECEDING) AS recent",
        f"sum(value) {over_clause} ROWS UNBOUNDED PRECEDING) AS total",
    )
    assert_rows_equal(
        windowed.with_running_totals(total="value").rows, rows(expected_df)
    )
    row_numbers = sorted(row["_row"] for row in groups.large.collect())
    assert row_numbers == list(range(len(row_numbers))) and groups.slice_rows < 10


def test_ranks_in_large_groups_count_strictly_smaller_values(spark, tiny_windows):
    values = [(None, n % 11) for n in range(40)] + [("few", 1), ("few", 1), ("few", 2)]
    expected = [
        {
            "key": key,
            "value": value,
            "group_size": len(group_values),
            "below": sum(other < value for other in group_values),
        }
        for key, value in values
        for group_values in [[other for group_key, other in values if group_key == key]]
    ]
    assert_rows_equal(
        with_group_ranks(table(spark, "key value", values), ["key"], below="value"),
        expected,
    )


def test_skew_join_splits_hot_key_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    skewed_df = session.range(200_000, numPartitions=8).selectExpr(
        "id", "IF(id % 50 = 0, id, 1) AS key"
    )
    joined_df = skew_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    ).selectExpr("max(id + count)")
    assert joined_df.collect() == [(199_999 + 196_000,)]
    assert "skew=true" in get_physical_plan(joined_df)


def test_distributed_pagerank_matches_single_task_result(spark):
    rng = random.Random(2)
    edges = [
        ("large", a, b, rng.randint(1, 9))
        for a in range(8)
        for b in range(10)
        if a != b
    ] + [("small", 1, 2, 3)]
    edges_df = table(spark, "graph src dst weight", edges)
    ranks_df = pagerank(edges_df, ["graph"], tolerance=1e-9, max_task_edges=5)
    assert_rows_equal(ranks_df, rows(pagerank(edges_df, ["graph"])), tolerance=1e-8)
    assert dict(
        ranks_df.where("graph = 'small'").select("node", "rank").collect()
    ) == pytest.approx({1: 20 / 57, 2: 37 / 57})


def test_solve_linear_matches_numpy(spark):
    entries, equations, expected = [], [], []
    for system, size in enumerate([2, 4, 5]):
        noise = np.random.default_rng(size).normal(size=(size + 1, size))
        matrix, constants = noise[1:] @ noise[1:].T + 5 * np.eye(size), noise[0]
        entries += [
            (system, i, j, matrix[i, j]) for i in range(size) for j in range(size)
        ]
        equations += [(system, i, matrix[i, i], constants[i]) for i in range(size)]
        solution = np.linalg.solve(matrix, constants)
        expected += [
            {"system": system, "node": node, "value": value}
            for node, value in enumerate(solution)
        ]
    weights_df = table(spark, "system equation node weight", entries)

    def matvec(vector_df):
        return weights_df.join(vector_df, ["system", "node"]).selectExpr(
            "system", "equation", "weight * value"
        )

    solution_df = solve_linear(
        table(spark, "system node diagonal constant", equations),
        ["system", "node"],
        matvec,
    )
    assert_rows_equal(solution_df, expected)


def test_replicate_rows_handles_counts_above_batch_size(spark):
    replicated_df = replicate_rows(
        table(spark, "name times", [("none", 0), ("one", 1), ("many", 10)]),
        "times",
        lot=3,
    )
    assert sorted(row.name for row in replicated_df.collect()) == ["many"] * 10 + [
        "one"
    ]


@pytest.mark.parametrize("edges_at_once", [3, 1000])
def test_connected_components_on_chain_star_and_multiple_graphs(spark, edges_at_once):
    chain = random.Random(3).sample(range(-20, 60), 80)
    edges = [("a", *pair) for pair in zip(chain, chain[1:])] + [
        ("a", 999, leaf) for leaf in range(100, 130)
    ]
    edges += [("a", 500, 500), ("b", 7, 999), ("b", 999, 7)]
    random.Random(4).shuffle(edges)
    components_df = connected_components(
        table(spark, "graph src dst", edges),
        ["graph"],
        ScratchSpace(spark, "test"),
        edges_at_once,
    )
    expected = [("a", node, -20) for node in chain] + [
        ("a", node, 100) for node in [999, *range(100, 130)]
    ]
    assert sorted(components_df.collect()) == sorted(
        [*expected, ("b", 7, 7), ("b", 999, 7)]
    )


@pytest.mark.parametrize(
    ("size", "cell_points"), [(1, 100), (4, 1), (600, 3), (600, 40)]
)
def test_nearest_neighbours_match_brute_force(spark, size, cell_points):
    points = np.random.default_rng(4).integers(-12, 12, (size, 3)) ** 3 / 8
    points[: size // 3] = points[0]
    points[size // 2 :, 1] = 0
    points_df = table(
        spark,
        "id a b c",
        [(point_id, *point) for point_id, point in enumerate(points.tolist())],
    )
    expected = []
    for point_id, point in enumerate(points):
        distances = np.linalg.norm(points - point, axis=1)
        nearest_ids = [
            other_id
            for other_id in np.argsort(distances, kind="stable").tolist()
            if other_id != point_id
        ][:5]
        expected += [
            {
                "id": point_id,
                "neighbour_no": rank,
                "neighbour_id": neighbour_id,
                "distance": distances[neighbour_id],
            }
            for rank, neighbour_id in enumerate(nearest_ids, 1)
        ]
    assert_rows_equal(
        nearest_neighbours(points_df, ["a", "b", "c"], 5, cell_points), expected
    )
