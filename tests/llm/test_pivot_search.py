import math

import numpy as np
import pytest

from pitchledger.llm import pivot_search, plans
from pitchledger.llm.pivot_search import (
    find_top_k_candidates,
    quantize,
    find_top_k_inner_products,
)
from pitchledger.llm.sql import statement
from tests.compare import assert_rows_equal, rows, run_sql
from tests.llm.corpus import with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize(
    "blocks", [{}, {"query_block": 20, "candidate_block": 90, "pivots": 3}]
)
def test_matches_brute_force_with_ties_and_edge_case_vectors(spark, blocks):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(600, 3)) * rng.choice([0.01, 1, 50], (600, 1))
    points[400:] = points[np.linalg.norm(points, axis=1).argmax()]
    valid_rows = [
        *enumerate(points.tolist()),
        (-10, []),
        (610, [0.0] * 3),
        (620, [-0.3]),
        (630, [1.0, 2.0, 3.0, 4e6]),
    ]
    invalid_embeddings = [
        None,
        [1.0, None, 1.0],
        [math.nan] * 3,
        [math.inf, 0.0, 0.0],
        [-math.inf] * 3,
        [1e300, None],
    ]
    values = [
        *valid_rows,
        valid_rows[0],
        (None, [9e3] * 3),
        *zip(range(700, 800, 10), invalid_embeddings),
    ]
    vectors = quantize(
        with_conflicting_columns(
            spark.createDataFrame(values, EMBEDDINGS_SCHEMA), "vector"
        )
    )
    vectors = with_conflicting_columns(vectors, "tile", "distances", "score")

    quantized = {
        vec_id: [math.floor(256 * x) for x in point] for vec_id, point in valid_rows
    }
    expected = []
    for query_id in (vec_id for vec_id in quantized if vec_id % 10 == 0):
        scores = {
            n: sum(a * b for a, b in zip(quantized[query_id], quantized[n]))
            for n in quantized
            if n != query_id
        }
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda n: (-scores[n], n))[:5], 1
        ):
            expected.append(
                {
                    "query_id": query_id,
                    "rank": rank,
                    "vec_id": vec_id,
                    "score": scores[vec_id],
                }
            )
    assert_rows_equal(
        find_top_k_inner_products(vectors.where("vec_id % 10 = 0"), vectors, **blocks),
        expected,
    )


def test_scores_large_vectors_exactly_and_raises_only_on_result_overflow(spark):
    def get_top_matches(*points: list[float]) -> list[tuple]:
        vectors = quantize(spark.createDataFrame(enumerate(points), EMBEDDINGS_SCHEMA))
        return sorted(
            find_top_k_inner_products(vectors.where("vec_id = 0"), vectors, k=2)
            .drop("query_id")
            .collect()
        )

    assert get_top_matches([1.0, 0.0], [0.5, 0.0], [1e7, 0.0], [-1e16, 0.0]) == [
        (1, 2, 655_360_000_000),
        (2, 1, 32_768),
    ]
    assert get_top_matches([1e12, 1e12, 1.0], [1e12, -1e12, 1.0]) == [(1, 1, 65_536)]
    for overflowing_vector in ([1e12], [1e300]):
        with pytest.raises(Exception, match="64 bits"):
            get_top_matches(overflowing_vector, overflowing_vector)


def test_prunes_most_blocks_for_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(2)
    visits_per_block = []
    original_search = pivot_search._searched
    centroids = rng.normal(size=(20, 16))
    centroids *= 1_000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    points = (
        centroids[rng.integers(20, size=4_000)] + rng.normal(scale=10, size=(4_000, 16))
    ).astype(int)

    def search_spy(visits, candidates, *sizes):
        visits_per_block.append(
            visits.count() / candidates.select("block").distinct().count()
        )
        return original_search(visits, candidates, *sizes)

    monkeypatch.setattr(pivot_search, "_searched", search_spy)
    vectors = spark.createDataFrame(
        enumerate(points.tolist()), "vec_id long, vector array<long>"
    )
    result_df = find_top_k_inner_products(
        vectors.where("vec_id < 100"), vectors, candidate_block=100
    )
    scores = np.where(np.eye(100, 4_000), -np.inf, points[:100] @ points.T)
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :5].ravel().tolist()
    assert [row["vec_id"] for row in sorted(result_df.collect())] == expected and sum(
        visits_per_block
    ) / 100 < 0.15


def test_scoring_stops_early_when_no_upper_bound_can_reach_top_k():
    vectors = np.arange(10_000)[:, None]
    ids, scores, num_scored = find_top_k_candidates(
        np.array([2]), 2.0 * vectors[:, 0] + 100, vectors, np.arange(10_000), 2
    )
    assert (ids.tolist(), scores.tolist(), num_scored) == (
        [9_999, 9_998],
        [19_998, 19_996],
        52,
    )


def test_few_or_no_candidates(spark):
    pair_df = quantize(
        spark.createDataFrame([(1, [1.0]), (2, [-0.001])], EMBEDDINGS_SCHEMA)
    )
    assert sorted(find_top_k_inner_products(pair_df, pair_df).collect()) == [
        (1, 1, 2, -256),
        (2, 1, 1, -256),
    ]
    assert (
        rows(find_top_k_inner_products(pair_df, pair_df.limit(0)))
        == rows(find_top_k_inner_products(pair_df.limit(0), pair_df))
        == []
    )


def test_plan_matches_sql_on_sample(spark, sample):
    assert_rows_equal(
        plans.nearest_embeddings(spark, sample),
        run_sql(sample, statement("nearest_embeddings")).to_pylist(),
    )
