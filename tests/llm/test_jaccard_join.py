import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from pitchledger.llm import jaccard_links, plans
from pitchledger.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_near_duplicates,
    required_repetitions,
)
from pitchledger.llm.jaccard_links import find_core, shingle_set
from tests.compare import assert_rows_equal, rows, table
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)


def brute_force_jaccard_join(corpus: list[tuple]) -> list[dict]:
    shingle_sets = []
    inverted_index = defaultdict(list)
    for row_idx, (_, text) in enumerate(corpus):
        words = (text or "").lower().encode().split()
        shingle_sets.append(
            {
                tuple(words[pos : pos + 5])
                for pos in range(max(len(words) - 4, bool(words)))
            }
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(row_idx)
    neighbors = []
    for row_idx, shingles in enumerate(shingle_sets):
        overlaps = Counter(
            other
            for shingle in shingles
            for other in inverted_index[shingle]
            if other != row_idx
        )
        neighbors.append(
            {
                other
                for other, n in overlaps.items()
                if 5 * n >= 4 * (len(shingles) + len(shingle_sets[other]) - n)
            }
        )
    results = []
    for row_idx, (doc_id, _) in enumerate(corpus):
        component = {row_idx}
        while (
            frontier := set().union(*(neighbors[member] for member in component))
            - component
        ):
            component |= frontier
        class_id = min(
            {corpus[member][0] for member in component} - {None}, default=None
        )
        results.append(
            {"doc_id": doc_id, "class_id": class_id, "n_links": len(neighbors[row_idx])}
        )
    return results


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Build a corpus of near and exact duplicates, a shared passage, an edit chain, borderline pairs and edge cases."""
    rng = random.Random(5)
    hot_text = generate_text(rng, 150)
    passage = generate_text(rng, 40)
    chain = [generate_text(rng, 100)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = (
        [apply_random_edits(rng, hot_text, rng.randint(0, 4)) for _ in range(70)]
        + [chain[3]] * 40
        + chain
    )
    texts += [f"{passage} {generate_text(rng, 50)}" for _ in range(40)]
    for prefix_length in (83, 84, 85):
        full_text = generate_text(rng, 104)
        texts += [full_text, " ".join(full_text.split()[:prefix_length])]
    long_text = generate_text(rng, 30_000)
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 100),
        None,
        None,
        "",
        " ",
        "Two words",
        "two\n WORDS",
        "words two",
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (500, "said twice"),
        (500, "said twice"),
        (500, hot_text),
        (None, hot_text),
        (None, "x"),
    ]


@pytest.mark.parametrize("sizes", [{}, {"bucket_sets": 12, "block_sets": 10}])
def test_link_counts_and_clusters_match_brute_force(spark, corpus, sizes):
    docs = with_conflicting_columns(documents(spark, corpus), "class_id")
    actual = rows(cluster_near_duplicates(docs, **sizes))
    expected = brute_force_jaccard_join(corpus)
    assert_rows_equal(
        [{name: row[name] for name in expected[0]} for row in actual], expected
    )
    assert_extra_columns_preserved(actual)


def test_keeps_smallest_id_per_cluster(spark):
    text = generate_text(random.Random(6), 200)
    values = [
        (3, f"{text} more"),
        (2, text),
        (2, text),
        (None, text),
        (4, None),
        (5, None),
        (6, "other"),
        (6, "other"),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*values, (5, None), (7, ""), (7, "")])
    ).select("doc_id", "text")
    assert sorted(deduplicated_df.collect()) == [
        (2, text),
        (4, None),
        (5, None),
        (6, "other"),
        (7, ""),
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
def test_all_pairs_in_core_meet_jaccard_threshold(threshold):
    rng = random.Random(7)
    page = generate_text(rng, 120)
    texts = [
        f"{apply_random_edits(rng, page, rng.randint(0, 6))} {generate_text(rng, rng.randint(0, 15))}"
        for _ in range(300)
    ]
    shingle_sets = [shingle_set(text, 5) for text in texts]
    core_id, core_mask = find_core(shingle_sets, threshold)
    assert (
        core_id
        == find_core(shingle_sets[:40], threshold)[0]
        == find_core([shingle_set(page, 5)], threshold)[0]
    )
    assert 1 < core_mask.sum() < len(shingle_sets)
    core = [
        set(shingles.tolist())
        for shingles, in_core in zip(shingle_sets, core_mask)
        if in_core
    ]
    assert all(len(a & b) / len(a | b) >= threshold for a, b in combinations(core, 2))


@pytest.fixture
def seats(monkeypatch) -> list[int]:
    """Record the number of text-to-tile assignments made by each join."""
    assignment_counts = []
    original_assign = jaccard_links._seats

    def assign_spy(groups, blocks):
        assignments_df = original_assign(groups, blocks)
        assignment_counts.append(
            assignments_df.selectExpr("coalesce(sum(size(tiles)), 0)").first()[0]
        )
        return assignments_df

    monkeypatch.setattr(jaccard_links, "_seats", assign_spy)
    return assignment_counts


def test_pages_sharing_a_template_skip_pairwise_comparison(spark, seats):
    rng = random.Random(9)
    template = generate_text(rng, 150)
    pages = [f"{template} {generate_text(rng, 50)}" for _ in range(300)]
    variants = [apply_random_edits(rng, page, 2) for page in pages[:10]] + [
        template,
        " ".join(pages[20].split()[:170]),
    ]
    corpus = list(enumerate(pages + variants))
    result_df = cluster_near_duplicates(
        documents(spark, corpus), bucket_sets=40, block_sets=30
    )
    assert_rows_equal(
        result_df.select("doc_id", "class_id", "n_links"),
        brute_force_jaccard_join(corpus),
    )

    pages = [f"{template} {generate_text(rng, 50)}" for _ in range(6_000)]
    assert (
        cluster_near_duplicates(documents(spark, enumerate(pages)))
        .where("n_links > 0")
        .isEmpty()
    )
    # With a tile for every pair of blocks, each page would be replicated seven times.
    assert seats[1] < len(pages)


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, seats):
    rng = random.Random(8)
    page = generate_text(rng, 120)
    texts = [
        apply_random_edits(rng, page, edits) for edits in [1] * 300 + [2, 3, 4, 5] * 4
    ]
    near_duplicates = [*enumerate([*texts, *texts[::30]]), *[(0, texts[0])] * 20]
    docs = documents(spark, near_duplicates)
    expected = brute_force_jaccard_join(near_duplicates)
    sizes = {"bucket_sets": 20, "block_sets": 20}

    assert_rows_equal(
        cluster_near_duplicates(docs, **sizes).select("doc_id", "class_id", "n_links"),
        expected,
    )
    retained_ids = sorted(
        row["doc_id"] for row in rows(drop_near_duplicates(docs, **sizes))
    )
    assert retained_ids == sorted({row["class_id"] for row in expected})
    # With a tile for every pair of the 16 blocks, each text would be replicated 16 times.
    assert len(seats) == 2 and max(seats) <= 3 * len(texts)


def test_required_repetitions_increase_with_depth_and_target_recall():
    assert (
        required_repetitions(0.8, 0.8, depth=1)
        == required_repetitions(1, 0.9999, depth=30)
        == 1
    )
    assert (
        required_repetitions(0.8, 0.99, 1)
        < required_repetitions(0.8, 0.99, 9)
        < required_repetitions(0.8, 0.9999, 9)
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(cluster_near_duplicates(documents(spark, []))) == []


def test_plan_matches_brute_force_on_sample(spark, sample):
    expected = brute_force_jaccard_join(
        [(row["doc_id"], row["text"]) for row in table(sample, "documents")]
    )
    assert_rows_equal(plans.near_duplicate_classes(spark, sample), expected)
