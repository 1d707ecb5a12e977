import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchledger.llm import excerpts, plans
from pitchledger.llm.suffix_dedup import remove_repeated_bytes, find_tied_suffixes
from tests.compare import assert_rows_equal, rows, table
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_repetitive_corpus,
    mask_to_spans,
    with_conflicting_columns,
)


def brute_force_suffix_dedup(corpus: list[tuple], length: int) -> list[dict]:
    encoded = [(text or "").encode() for _, text in corpus]
    ngram_counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    results = []
    for (doc_id, _), data in zip(corpus, encoded):
        duplicate_mask = [False] * len(data)
        for i in range(len(data) - length + 1):
            if ngram_counts[data[i : i + length]] > 1:
                duplicate_mask[i : i + length] = [True] * length
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(data),
                "removed_spans": mask_to_spans(duplicate_mask),
                "kept": kept_bytes,
            }
        )
    return results


def count_shared_words(corpus: list[tuple], length: int) -> list[int]:
    tokenized = [(text or "").encode().split() for _, text in corpus]
    doc_ids_by_ngram = defaultdict(set)
    ngrams_per_doc = [
        [b" ".join(words[i : i + length]) for i in range(len(words) - length + 1)]
        for words in tokenized
    ]
    for (doc_id, _), ngrams in zip(corpus, ngrams_per_doc):
        for ngram in ngrams:
            doc_ids_by_ngram[ngram].add(doc_id)
    shared_starts = (
        [i for i, ngram in enumerate(ngrams) if len(doc_ids_by_ngram[ngram]) > 1]
        for ngrams in ngrams_per_doc
    )
    return [
        len({start + offset for start in starts for offset in range(length)})
        for starts in shared_starts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 2**63]), max_size=60), st.integers(1, 9))
def test_find_tied_suffixes_sorts_and_buckets_by_shared_prefix(grams, depth):
    prefixes = [tuple(grams[i : i + depth]) for i in range(len(grams))]
    buckets = find_tied_suffixes(np.array(grams, np.uint64), depth)
    actual = [prefixes[suffix] for suffix in buckets.suffixes]
    assert actual == sorted(prefix for prefix in prefixes if prefixes.count(prefix) > 1)
    assert (
        len(set(zip(actual, buckets.pointers)))
        == len(set(actual))
        == len(set(buckets.pointers))
    )


@pytest.mark.parametrize(("length", "max_anchor_excerpts"), [(400, 5), (21, 4_000)])
def test_dedup_matches_brute_force_on_edge_cases_and_frequent_passages(
    spark, length, max_anchor_excerpts
):
    corpus = make_repetitive_corpus(length)
    docs_df = with_conflicting_columns(documents(spark, corpus), "KEPT", "n_bytes")
    actual = rows(remove_repeated_bytes(docs_df, length, max_anchor_excerpts))
    expected = brute_force_suffix_dedup(corpus, length)
    assert_rows_equal(
        [{name: row[name] for name in expected[0]} for row in actual], expected
    )
    assert_extra_columns_preserved(actual)


def test_shared_word_counts_match_brute_force(spark):
    corpus = make_repetitive_corpus(7)
    result_df = remove_repeated_bytes(
        with_conflicting_columns(documents(spark, corpus), "covered"), passage_words=7
    )
    expected = [
        {"doc_id": row[0], "n_shared_words": n_shared}
        for row, n_shared in zip(corpus, count_shared_words(corpus, 7))
    ]
    assert_rows_equal(result_df.select("doc_id", "n_shared_words"), expected)


def test_five_megabyte_periodic_runs_are_removed_exactly_with_few_excerpts(spark):
    runs = [pattern * (5_000_002 // len(pattern)) for pattern in (" ", "ab", "1234567")]
    for run in runs:
        assert (
            len(
                excerpts._compute_excerpts(
                    np.frombuffer(run.encode(), np.uint8), 400, 334
                )[0]
            )
            <= 3
        )
    result_df = remove_repeated_bytes(
        documents(spark, enumerate(f"<{run}|{run[:399]}>" for run in runs))
    )
    assert_rows_equal(
        result_df.select("doc_id", "removed_spans", "kept"),
        (
            {
                "doc_id": doc_id,
                "removed_spans": [{"start": 1, "stop": 5_000_003}],
                "kept": f"<|{run[:399]}>".encode(),
            }
            for doc_id, run in enumerate(runs)
        ),
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_bytes(documents(spark, []))) == []


def test_repeated_bytes_plan_matches_brute_force_on_sample(spark, sample):
    corpus = [(row["doc_id"], row["text"]) for row in table(sample, "documents")]
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["removed_spans"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
            "n_shared_words": n_shared,
        }
        for row, n_shared in zip(
            brute_force_suffix_dedup(corpus, 400), count_shared_words(corpus, 51)
        )
    ]
    assert any(row["n_spans"] > 1 for row in expected)
    assert_rows_equal(plans.repeated_bytes(spark, sample), expected)
