import math

import pytest

from pitchledger.llm import plans
from pitchledger.llm.phrase_dedup import remove_repeated_phrases
from pitchledger.llm.sql import statement
from tests.compare import assert_rows_equal, rows, run_sql
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_repetitive_corpus,
    mask_to_spans,
    with_conflicting_columns,
)


def brute_force_phrase_dedup(corpus: list[tuple], length: int) -> list[dict]:
    tokenized_docs = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode().split())
        for doc_id, text in corpus
    ]
    first_rank_by_phrase, results = {}, []
    for doc_id, rank, words in sorted(tokenized_docs, key=lambda doc: doc[1]):
        removal_mask = [False] * len(words)
        for start in range(len(words) - length + 1):
            if (
                first_rank_by_phrase.setdefault(
                    b" ".join(words[start : start + length]), rank
                )
                < rank
            ):
                removal_mask[start : start + length] = [True] * length
        retained_text = b" ".join(
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        ).decode()
        results.append(
            {
                "doc_id": doc_id,
                "n_words": len(words),
                "removed_spans": mask_to_spans(removal_mask),
                "kept": retained_text,
            }
        )
    return results


@pytest.mark.parametrize(("words", "max_anchor_excerpts"), [(50, 3), (6, 4_000)])
def test_matches_brute_force_with_edge_cases_and_frequent_passages(
    spark, words, max_anchor_excerpts
):
    corpus = make_repetitive_corpus(words)
    docs = with_conflicting_columns(documents(spark, corpus), "kept", "n_words")
    actual = rows(remove_repeated_phrases(docs, words, max_anchor_excerpts))
    expected = brute_force_phrase_dedup(corpus, words)
    assert_rows_equal(
        [{name: row[name] for name in expected[0]} for row in actual], expected
    )
    assert_extra_columns_preserved(actual)


def test_matches_windows_against_original_text_and_keeps_first_document_intact(spark):
    docs = documents(
        spark,
        [
            (1, "a b c a b c"),
            (2, "x  a b\nc y"),
            (3, "b c y z"),
            (4, "x y z"),
            (5, "A b c"),
        ],
    )
    retained_texts = dict(
        remove_repeated_phrases(docs, 3).select("doc_id", "kept").collect()
    )
    assert retained_texts == {
        1: "a b c a b c",
        2: "x y",
        3: "z",
        4: "x y z",
        5: "A b c",
    }


def test_removes_five_megabyte_repeated_runs_exactly(spark):
    patterns = ["a ", "b c ", "d e f g h i j "]
    corpus = [*enumerate(pattern * 60 for pattern in patterns)]
    corpus += enumerate(
        (f"< {pattern * (5_000_016 // len(pattern))}>" for pattern in patterns), 10
    )
    result_df = remove_repeated_phrases(documents(spark, corpus)).where(
        "size(removed_spans) > 0"
    )
    expected_fields = {
        "removed_spans": [{"start": 1, "stop": 2_500_009}],
        "kept": "< >",
    }
    assert_rows_equal(
        result_df.select("doc_id", *expected_fields),
        [{"doc_id": doc_id} | expected_fields for doc_id in (10, 11, 12)],
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_phrases(documents(spark, []))) == []


def test_plan_matches_sql_on_sample(spark, sample):
    expected = run_sql(sample, statement("repeated_phrases")).to_pylist()
    assert any(0 < row["n_removed"] < row["n_words"] for row in expected)
    assert_rows_equal(plans.repeated_phrases(spark, sample), expected)
