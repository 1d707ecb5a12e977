import random
import re
from collections import Counter, defaultdict

import pytest

from pitchledger.llm import collocations, plans
from pitchledger.llm.collocations import mine_collocations, rank_phrases
from pitchledger.llm.sql import statement
from pitchledger.sources.buckets import BucketSpec
from tests.compare import assert_rows_equal, get_physical_plan, rows, run_sql
from tests.llm.corpus import documents, generate_text, with_conflicting_columns


def brute_force_collocations(
    corpus: list[tuple], min_count: int, top: int, absorb_percent: int
) -> list[dict]:
    counts_by_lang = defaultdict(Counter)
    expected = []
    for _, text, lang in corpus:
        for segment in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            words = segment.split()
            ngrams = (
                tuple(words[start : start + size])
                for size in range(1, 6)
                for start in range(len(words) - size + 1)
            )
            counts_by_lang["und" if lang is None else lang].update(ngrams)
    for lang, counts in counts_by_lang.items():
        total_words, ranked = (
            sum(count for words, count in counts.items() if len(words) == 1),
            [],
        )
        candidates = {
            words: b" %s " % b" ".join(words)
            for words in counts
            if len(words) > 1 and counts[words] >= min_count
        }
        for words, phrase in candidates.items():
            superphrase_counts = [
                counts[other]
                for other, text in candidates.items()
                if phrase in text and other != words
            ]
            if (
                100 * max(superphrase_counts, default=0)
                < absorb_percent * counts[words]
            ):
                split_scores = [
                    (
                        1000
                        * counts[words]
                        * total_words
                        // (counts[words[:k]] * counts[words[k:]]),
                        k,
                    )
                    for k in range(1, len(words))
                ]
                score, k = min(split_scores)
                ranked.append(
                    (
                        -score,
                        -counts[words],
                        phrase[1:-1],
                        counts[words[:k]],
                        counts[words[k:]],
                    )
                )
        for rank, (score, neg_count, phrase, head_count, tail_count) in enumerate(
            sorted(ranked)[:top], 1
        ):
            stats = {
                "a": -neg_count,
                "l": head_count,
                "r": tail_count,
                "n": total_words,
                "score": -score,
            }
            expected.append(
                {"lang": lang, "rank": rank, "phrase": phrase.decode()} | stats
            )
    return expected


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(5)
    words = [
        "a",
        "A",
        "b",
        "é",
        "É",
        "😀",
        "￿",
        "x\xa0y",
        "New York",
        "one two three four five six",
    ]
    separators = [" "] * 12 + ["\t", "  ", ".", ", ", "\n", "\v", "?!"]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(40))
        for _ in range(90)
    ]
    texts += [None, "", " . ", "ha " * 30_000, generate_text(rng, 500)]
    corpus = [
        (doc_id, text, ["aa", "aa", "bb", None, "und", ""][doc_id % 6])
        for doc_id, text in enumerate(texts)
    ]
    return corpus + [corpus[0]] * 45 + [(None, "lone words", "cc")]


@pytest.mark.parametrize(
    ("broadcast_bytes", "top", "absorb_percent"), [(2**20, 5_000, 100), (1_000, 40, 60)]
)
def test_matches_brute_force_on_edge_cases(
    spark, monkeypatch, broadcast_bytes, top, absorb_percent
):
    monkeypatch.setattr(collocations, "MAX_BROADCAST_BYTES", broadcast_bytes)
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_corpus()), "piece", "phrase", "text_no"
    )
    actual = mine_collocations(
        docs, min_count=3, top=top, absorb_percent=absorb_percent
    )
    assert_rows_equal(
        actual,
        brute_force_collocations(make_edge_case_corpus(), 3, top, absorb_percent),
    )


def test_scores_stay_exact_beyond_64_bits(spark):
    phrase_count = 10**14 + 3
    total_words = 9 * 10**17 + 1
    head_counts = [3 * 10**15 + 7, 10**14 + 9]
    tail_counts = [10**14 + 5, 3 * 10**15 + 1]
    base_schema = "lang string, phrase string, length int, id long, prefix long, suffix long, a long, n long"
    phrases = spark.createDataFrame(
        [
            (
                "aa",
                "x y z",
                3,
                0,
                0,
                1,
                phrase_count,
                total_words,
                head_counts,
                tail_counts,
            )
        ],
        f"{base_schema}, heads array<long>, tails array<long>",
    )
    scores = [
        1000 * phrase_count * total_words // (head * tail)
        for head, tail in zip(head_counts, tail_counts)
    ]
    assert scores == [299_999, 299_999]
    assert rank_phrases(phrases, 1, 100).collect() == [
        (
            "aa",
            1,
            "x y z",
            phrase_count,
            head_counts[0],
            tail_counts[0],
            total_words,
            299_999,
        )
    ]


def test_phrase_extension_uses_sort_merge_join_without_shuffle_or_sort(
    spark, monkeypatch
):
    captured_plans = []
    original_append = BucketSpec.append

    def spy_append(bucket_spec, occurrences, path):
        captured_plans.append(get_physical_plan(occurrences))
        original_append(bucket_spec, occurrences, path)

    monkeypatch.setattr(BucketSpec, "append", spy_append)
    actual = mine_collocations(
        documents(spark, [(1, "a b c. a b c. a b", "aa")]), min_count=2, max_words=3
    )
    assert actual.select("phrase", "a", "score").collect() == [
        ("a b", 3, 2666),
        ("a b c", 2, 2666),
    ]
    assert "SortMergeJoin" in captured_plans[1] and not re.search(
        r"\bExchange|\bSort\b", captured_plans[1]
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(mine_collocations(documents(spark, []))) == []


def test_plan_matches_sql_on_sample(spark, sample):
    actual = plans.collocations(spark, sample).toArrow()
    expected = run_sql(sample, statement("collocations"))
    assert len(expected) and actual.schema.types == expected.schema.types
    assert_rows_equal(actual.to_pylist(), expected.to_pylist())
