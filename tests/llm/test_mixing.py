import random
from collections import Counter
from fractions import Fraction

import pytest

from pitchledger.llm import mixing, plans
from pitchledger.llm.mixing import cyclic_weights, mix_sources, plan_mix
from tests.compare import rows, table
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    with_conflicting_columns,
)


def water_fill(sizes: dict, weights: dict, budget: Fraction, max_epochs: int) -> dict:
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = budget - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source, share in shares.items()
            if share > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_expected_mixture(actual: list[dict]) -> None:
    """Assert that a budget of 150% of the word count is split by cyclic weights 3, 1 and 2, capped at two epochs."""
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in actual:
        assert row["size"] == len((row["text"] or "").encode().split())
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["size"] * row["repeats"]
        max_doc_sizes[row["source"]] = max(max_doc_sizes[row["source"]], row["size"])
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = water_fill(
        sizes,
        dict(zip(sorted_sources, [3, 1, 2] * len(sizes))),
        Fraction(3, 2) * sizes.total(),
        2,
    )
    for row in actual:
        source = row["source"]
        assert row["source_size"] == sizes[source] and row["target"] == pytest.approx(
            float(targets[source])
        )
        assert abs(row["repeats"] - targets[source] / max(sizes[source], 1)) < 1
        assert abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(1)
    sources = ["hot"] * 300 + ["Z", "é", "😀", "￿", "", None] * 40 + ["small"] * 3
    values = [
        (n, "w\t\xa0 " * rng.randint(1, 40), None, source)
        for n, source in enumerate(sources)
    ]
    edge_cases = [
        (900, None, None, "blank"),
        (901, "", None, "hot"),
        (None, "a", None, "Z"),
    ]
    return [*values, *edge_cases, edge_cases[2], (902, "w " * 9_000, None, "long")]


def test_targets_and_repeats_with_edge_cases(spark, corpus):
    docs = with_conflicting_columns(
        documents(spark, corpus), "size", "target", "weight"
    )
    actual = rows(plan_mix(docs, cyclic_weights(docs, [3, 1, 2]), scale=1.5))
    assert len(actual) == len(corpus)
    assert_expected_mixture(actual)
    assert_extra_columns_preserved(actual)


def test_mixture_depends_on_seed_but_not_partitioning(
    spark, corpus, tiny_windows, monkeypatch
):
    docs = documents(spark, corpus)
    weight_rows = [("hot", 1.0), ("hot", 1.0), (None, 1.0), ("Z", -1.0), ("é", None)]
    weights_df = spark.createDataFrame(weight_rows, "source string, weight double")

    def count_sampled_docs(df, seed: int) -> Counter:
        return Counter(
            mix_sources(df, weights_df, scale=0.3, seed=seed)
            .select("doc_id", "source")
            .collect()
        )

    baseline = count_sampled_docs(docs, 1)
    assert {source for _, source in baseline} == {"hot", None} and set(
        baseline.values()
    ) == {1, 2}
    assert count_sampled_docs(docs, 2) != baseline
    monkeypatch.setattr(mixing, "_BIN_BITS", 62)
    assert count_sampled_docs(docs.repartition(5), 1) == baseline


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert rows(plan_mix(docs, cyclic_weights(docs, [1]))) == []


def test_plan_produces_expected_mixture_on_sample(spark, sample):
    docs_by_id = {row["doc_id"]: row for row in table(sample, "documents")}
    actual = [
        docs_by_id[row["doc_id"]] | row for row in rows(plans.source_mix(spark, sample))
    ]
    assert len(actual) == len(docs_by_id) and all(
        row["taken"] == row["repeats"] * row["size"] for row in actual
    )
    assert_expected_mixture(actual)
