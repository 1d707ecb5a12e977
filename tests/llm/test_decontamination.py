import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pitchledger.distributed import scratch
from pitchledger.llm import decontamination, plans
from pitchledger.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    build_hamming_index,
    hamming_join,
    plan_index_batches,
    with_simhash,
)
from tests.compare import get_physical_plan, rows, table
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        documents(spark, items).withColumnRenamed("doc_id", "item_id"), "item"
    )


@pytest.mark.parametrize("widest", [1, 5, 31, 47])
def test_simhash_is_bitwise_majority_vote(spark, widest):
    rng = np.random.default_rng(widest)
    windows = [
        rng.integers(-(2**63), 2**63, size).tolist()
        for size in range(1, widest + 1, 2)
        for _ in range(3)
    ]
    fingerprints_df = with_simhash(
        spark.createDataFrame(pa.table({"n": range(len(windows)), "window": windows})),
        widest,
    )
    assert [row["print"] % 2**64 for row in sorted(fingerprints_df.collect())] == [
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in window) > len(window)
        )
        for window in windows
    ]


@pytest.mark.parametrize(("radius", "blocks"), [(7, 4), (2, 3), (3, 2)])
def test_hamming_join_finds_all_fingerprints_within_radius(spark, radius, blocks):
    rng = random.Random(radius)
    flipped_bits = [
        rng.sample(range(64), rng.randint(0, radius + 2)) for _ in range(2_000)
    ]
    fingerprints = np.array(
        [12345 ^ sum(1 << bit for bit in bits) for bits in flipped_bits], np.uint64
    ).view(np.int64)
    index = build_hamming_index(spark.sql("SELECT 12345L AS print"), radius, blocks)
    result_df = hamming_join(
        spark.createDataFrame(pa.table({"n": range(2_000), "print": fingerprints})),
        index,
        radius,
        blocks,
    )
    assert {row["n"] for row in rows(result_df)} == {
        n for n, bits in enumerate(flipped_bits) if len(bits) <= radius
    }


def test_index_batches_combine_small_groups_and_split_large_groups():
    assert plan_index_batches([0], 11) == [[(0, 0, 1)]]
    assert plan_index_batches([100, 200, 300], 11) == [
        [(0, 0, 1), (1, 0, 1), (2, 0, 1)]
    ]
    assert plan_index_batches([15_000, 30_000, 10], 11) == [
        [(0, 0, 1)],
        [(1, 0, 2)],
        [(1, 1, 2), (2, 0, 1)],
    ]


@pytest.mark.parametrize("max_broadcast_entries", [200, 10**6])
def test_finds_exact_copies_at_every_length_and_offset(
    spark, monkeypatch, max_broadcast_entries
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ENTRIES", max_broadcast_entries)
    rng = random.Random(7)
    items = [
        (length, generate_text(rng, length))
        for length in (*range(8, 20), 27, 28, 29, 37, 38, 39, 57, 58, 59, 150)
    ]
    corpus, expected = [], {}
    for length, item in items:
        for offset in range(13):
            variant = item.upper().replace(" ", ",\n") if offset % 2 else item
            corpus.append(
                (
                    len(corpus),
                    f"{generate_text(rng, offset)} {variant} {generate_text(rng, offset % 3)}",
                )
            )
            expected[corpus[-1][0]] = [
                {"similarity": 1.0, "item_id": length, "start": offset, "short": False}
            ]
    null_id_text = generate_text(rng, 20)
    corpus += [
        (900, None),
        (901, ""),
        (902, "too short"),
        (903, generate_text(rng, 500)),
        corpus[0],
    ]
    corpus += [(None, f"{generate_text(rng, 40_000)} {null_id_text}")]
    expected[None] = [
        {"similarity": 1.0, "item_id": None, "start": 40_000, "short": False}
    ]
    expected[902] = [{"similarity": 1.0, "item_id": 3, "start": 0, "short": True}]
    items += [items[0], (1, None), (2, ""), (3, "too short"), (None, null_id_text)]

    docs = with_conflicting_columns(documents(spark, corpus), "matches")
    # A low broadcast limit splits the index into batches and shuffles the weights. Radius 0 keeps the batch count low.
    actual = rows(
        find_contamination(
            docs,
            make_benchmark_df(spark, items),
            radius=0 if max_broadcast_entries < 500 else None,
        )
    )
    assert len(actual) == len(corpus) and all(
        row["matches"] == expected.get(row["doc_id"], []) for row in actual
    )
    assert_extra_columns_preserved(actual)


def test_finds_most_edited_copies_and_ignores_templates_and_reordered_words(spark):
    rng = random.Random(8)
    template = generate_text(rng, 50)
    items = [generate_text(rng, 55) for _ in range(30)] + [
        f"{template} {generate_text(rng, 7)}" for _ in range(20)
    ]
    texts = [apply_random_edits(rng, item, 1) for item in items[:30]]
    texts += [
        f"{template} {generate_text(rng, 7)}",
        " ".join(reversed(items[0].split())),
    ]
    words = items[1].split()
    texts += [" ".join([*words[:50], "changed", *words[51:]])]
    result_df = find_contamination(
        documents(spark, enumerate(texts)), make_benchmark_df(spark, enumerate(items))
    )
    matches = {row["doc_id"]: row["matches"] for row in rows(result_df)}
    assert (
        sum([match["item_id"] for match in matches[n]] == [n] for n in range(30)) >= 27
    )
    assert matches[30] == matches[31] == []
    assert matches[32] == [
        {"similarity": pytest.approx(50 / 56), "item_id": 1, "start": 0, "short": False}
    ]


def brute_force_best_windows(
    texts: list[str], items: list[str], threshold: float
) -> dict[tuple, tuple]:
    """Return the best window's (similarity, start) for each matching (doc_id, item_id), using exhaustive search."""

    def get_shingles(text: str) -> list[tuple]:
        words = text.split()
        return list(zip(words, words[1:], words[2:]))

    item_freq = Counter(
        shingle for item in items for shingle in set(get_shingles(item))
    )
    best_windows = {}

    def sum_weights(shingles: set) -> float:
        return float(
            np.cumsum([0, *(1 / item_freq[shingle] for shingle in sorted(shingles))])[
                -1
            ]
        )

    corpus = [get_shingles(text) for text in texts]
    for item_id, item in enumerate(map(get_shingles, items)):
        item_shingles = set(item)
        for doc_id, text in enumerate(corpus):
            if item_shingles.isdisjoint(text):
                continue
            aligned_starts = {
                pos - offset
                for pos, a in enumerate(text)
                for offset, b in enumerate(item)
                if a == b
            }
            for start in sorted(
                {0, *range(len(text) - len(item) + 1), *aligned_starts}
            ):
                window = set(text[max(start, 0) : start + len(item)])
                similarity = sum_weights(window & item_shingles) / (
                    sum_weights(item_shingles) + len(window - item_shingles)
                )
                if (
                    similarity >= threshold
                    and similarity > best_windows.get((doc_id, item_id), [0])[0]
                ):
                    best_windows[doc_id, item_id] = (similarity, max(start, 0))
    return best_windows


def get_actual_windows(
    spark, texts: list[str], items: list[str], **options
) -> dict[tuple, tuple]:
    result_df = find_contamination(
        documents(spark, enumerate(texts)),
        make_benchmark_df(spark, enumerate(items)),
        **options,
    )
    return {
        (row["doc_id"], m["item_id"]): (m["similarity"], m["start"])
        for row in rows(result_df)
        for m in row["matches"]
    }


def make_edited_copies() -> tuple[list[str], list[str]]:
    """Return (texts, items): items of varied lengths, copied with word substitutions, insertions, deletions or truncation."""
    rng = random.Random(10)
    template = generate_text(rng, 12)
    items = [generate_text(rng, length) for length in (*range(8, 61), 150)]
    items += [f"{template} {generate_text(rng, length)}" for length in range(1, 9)]
    items += [" ".join(rng.choices("pq", k=length)) for length in (9, 20)]
    texts = []
    for item in items:
        words, pos = item.split(), rng.randrange(len(item.split()))
        copies = [
            apply_random_edits(rng, item, edits)
            for edits in (1, 2, 3)
            for _ in range(3)
        ]
        copies += [
            " ".join([*words[:pos], "put in", *words[pos:]]),
            " ".join(words[:pos] + words[pos + 1 :]),
        ]
        texts += [
            f"{generate_text(rng, rng.randrange(70))} {copy} {generate_text(rng, pos % 9)}"
            for copy in copies
        ]
        texts += [
            " ".join([*words[pos:], generate_text(rng, 70)]),
            " ".join([generate_text(rng, 70), *words[:pos]]),
            copies[-1],
        ]
    return texts, items


def test_recall_on_edited_copies_is_at_least_90_percent_at_every_length(spark):
    texts, items = make_edited_copies()
    expected = brute_force_best_windows(texts, items, 0.5)
    actual = get_actual_windows(spark, texts, items)
    assert actual.items() <= expected.items()
    expected_counts, actual_counts = (
        Counter(len(items[item_id].split()) for _, item_id in matches)
        for matches in (expected, actual)
    )
    assert all(
        actual_counts[length] >= 0.9 * expected_counts[length]
        for length in expected_counts
    ) and len(actual) >= 0.98 * len(expected)


def test_finds_long_item_with_scattered_edits(spark):
    rng = random.Random(11)
    words = generate_text(rng, 8_000, "abcdefghijklmnop").split()
    copy = " ".join(
        f"edit{pos}" if pos % 20 == 10 else word for pos, word in enumerate(words)
    )
    actual = get_actual_windows(
        spark,
        [f"{generate_text(rng, 500)} {copy} {generate_text(rng, 500)}"],
        [" ".join(words)],
    )
    assert actual == {(0, 0): ((7_998 - 1_200) / (7_998 + 1_200), 500)}


@pytest.mark.parametrize("threshold", [0.5, 0.2])
def test_window_size_one_matches_brute_force_on_edited_copies(spark, threshold):
    texts, items = make_edited_copies()
    expected = brute_force_best_windows(texts, items, threshold)
    actual = get_actual_windows(
        spark, texts, items, threshold=threshold, max_window=1, radius=0
    )
    assert len(expected) > len(texts) / 2
    assert len(expected.keys() & actual.keys()) == len(expected)
    assert actual == expected


def test_short_items_and_scripts_without_spaces(spark):
    # All questions and texts are synthetic.
    long_item = "一列火车每小时行驶六十公里那么它三个半小时以后一共行驶了多少公里"
    items = [
        "Which river runs through Zorbia?",
        "yes it is",
        long_item,
        "哪一条河流经过这座古老城市",
        "你好",
    ]
    items += [
        "แม่น้ำสายใดไหลผ่านเมืองนี้",
        "capital of zorbia",
        "name every moon that circles planet vorn",
        "Ox",
    ]
    texts = [
        "Quiz: WHICH river,\nruns through zorbia",
        "which river runs through Elbia",
        "yes it is 你好",
    ]
    texts += [
        f"请问{long_item}呢",
        f"请问{long_item.replace('六', '七')}呢",
        f"请问{items[3]}呢",
        f"ถาม{items[5]}ครับ",
        items[0],
    ]
    texts += [
        "the capital of Zorbia has an ox in it",
        "name every moon that circles planet grell",
    ]
    assert get_actual_windows(spark, texts, items) == {
        (0, 0): (1.0, 1),
        (1, 0): (0.5, 0),
        (2, 1): (1.0, 0),
        (2, 4): (1.0, 3),
        (3, 2): (1.0, 2),
        (4, 2): (27 / 33, 2),
        (5, 3): (1.0, 2),
        (6, 5): (1.0, 3),
        (7, 0): (1.0, 0),
        (8, 6): (1.0, 1),
        (8, 8): (1.0, 6),
        (9, 7): (4 / 6, 0),
    }


def test_empty_inputs(spark):
    docs = documents(spark, [(1, generate_text(random.Random(9), 60)), (2, None)])
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == 2
    assert (
        rows(
            find_contamination(
                documents(spark, []), docs.withColumnRenamed("doc_id", "item_id")
            )
        )
        == []
    )


def test_plan_finds_exact_matches_in_sample_without_python_udfs(
    spark, sample, monkeypatch
):
    physical_plans = []
    original_write = scratch.write_parquet

    def write_spy(df, path, **metrics):
        physical_plans.append(get_physical_plan(df))
        return original_write(df, path, **metrics)

    def normalize(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    monkeypatch.setattr(scratch, "write_parquet", write_spy)
    result_df = plans.benchmark_contamination(spark, sample)
    items = [normalize(item["text"]) for item in table(sample, "benchmark")]
    texts = {
        doc["doc_id"]: normalize(doc["text"]) for doc in table(sample, "documents")
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    actual = rows(result_df.where("contaminated"))
    assert exact_match_ids and exact_match_ids == {
        row["doc_id"] for row in actual if row["similarity"] == 1
    }
    assert len(actual) <= 1.2 * len(exact_match_ids)
    assert not re.search(
        "Python|Pandas|Arrow", "".join([*physical_plans, get_physical_plan(result_df)])
    )


def test_broadcast_index_packs_many_keys_per_row(spark):
    fingerprints_df = spark.range(500).selectExpr("xxhash64(id) AS print")
    row_count, entry_count = (
        build_hamming_index(fingerprints_df, 11, 4)
        .selectExpr("count(*)", "sum(size(indexed))")
        .first()
    )
    assert entry_count == 500 * 4 * (1 + 16 + 120)
    assert row_count <= 4 * 2**16 // 64
