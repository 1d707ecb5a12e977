"""Check that sparse matrix-vector products match naive sums, avoid shuffling the matrix and split hot columns."""

import random
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pitchledger.distributed import sparse
from pitchledger.distributed.scratch import ScratchSpace
from pitchledger.distributed.sparse import SparseMatrix
from pitchledger.functions.expressions import sum_columns
from tests.compare import get_physical_plan, rows

BUCKET_SIZE = 200
_RNG = random.Random(1)
# Column 0 holds a third of the entries. Some entries have duplicate coordinates, and some have a null column key.
ENTRIES = [
    {"i": _RNG.randrange(2_000), "j": column, "weight": _RNG.randint(-9, 9)}
    for column in [0] * 400 + [None] * 10 + list(range(1, 80)) * 10
]
COLUMNS_WITH_VALUES = 70


def vector(spark):
    """Return a vector whose keys have a narrower integer type than the matrix keys."""
    return spark.range(COLUMNS_WITH_VALUES).selectExpr(
        "int(id) AS j", "id + 1 AS value"
    )


@pytest.fixture(scope="module")
def matrix(spark) -> Iterator[SparseMatrix]:
    with ScratchSpace(spark, "matrix") as scratch:
        entries = scratch.keep_and_count(
            spark.createDataFrame(pa.Table.from_pylist(ENTRIES))
        )
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(sparse, "ENTRIES_PER_BUCKET", BUCKET_SIZE)
            bucketed_matrix = SparseMatrix(entries, ["i"], ["j"], scratch)
        yield bucketed_matrix


def test_product_matches_naive_sums(spark, matrix):
    expected = Counter()
    for entry in ENTRIES:
        if entry["j"] in range(COLUMNS_WITH_VALUES):
            expected[entry["i"]] += entry["weight"] * (entry["j"] + 1)
    with matrix.iterating():
        actual = rows(
            matrix.times(vector(spark)).groupBy("i").agg(*sum_columns("value"))
        )
    assert {row["i"]: row["value"] for row in actual} == dict(expected)


def test_only_vector_is_shuffled(spark, matrix):
    with matrix.iterating():
        plan = get_physical_plan(matrix.times(vector(spark)))
    tree = plan.partition("\n\n")[0]
    assert "Bucketed: true" in plan and "ShuffledHashJoin" in tree
    assert (
        tree.count("Exchange") == 1 and "Sort" not in tree and "Broadcast" not in tree
    )


def test_hot_column_is_distributed_evenly_across_buckets(matrix):
    buckets = [
        pq.read_table(file)["j"].to_pylist() for file in matrix.entries.inputFiles()
    ]
    assert len(buckets) == len(ENTRIES) // BUCKET_SIZE and sum(
        map(len, buckets)
    ) == len(ENTRIES)
    assert all(
        0 < columns.count(0) < BUCKET_SIZE and len(columns) < 2 * BUCKET_SIZE
        for columns in buckets
    )


def test_restores_session_config_after_failed_iteration(spark, matrix):
    original_conf = spark.conf.getAll
    with pytest.raises(ArithmeticError), matrix.iterating():
        raise ArithmeticError
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("crowd", [0, 2 * BUCKET_SIZE])
def test_colocates_column_groups_unless_they_exceed_bucket_size(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(sparse, "ENTRIES_PER_BUCKET", BUCKET_SIZE)
    teams_df = spark.range(1_000).selectExpr(
        "id DIV 10 AS i", "id DIV 50 AS team", "id % 10 AS j", "2 AS weight"
    )
    entries_df = teams_df.union(spark.range(crowd).selectExpr("-1", "-1", "id", "2"))
    with ScratchSpace(spark, "matrix") as scratch:
        grouped_matrix = SparseMatrix(
            scratch.keep_and_count(entries_df),
            ["i"],
            ["team", "j"],
            scratch,
            together="team",
        )
        with grouped_matrix.iterating():
            terms_df = grouped_matrix.times(
                entries_df.selectExpr("team", "j", "j AS value").distinct()
            )
            actual = rows(
                terms_df.selectExpr("*", "spark_partition_id() AS task")
                .groupBy("i", "task")
                .agg(*sum_columns("value"))
            )
    assert sorted((row["i"], row["value"]) for row in actual if row["i"] >= 0) == [
        (i, 90) for i in range(100)
    ]
    partial_sums = [row["value"] for row in actual if row["i"] < 0]
    assert sum(partial_sums) == 2 * sum(range(crowd)) and len(partial_sums) == (
        7 if crowd else 0
    )
