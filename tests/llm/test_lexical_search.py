import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pitchledger.llm import lexical_search, plans
from pitchledger.llm.lexical_search import (
    PostingRuns,
    top_k_documents,
    build_index,
    rank_documents,
    read_index,
)
from pitchledger.llm.sql import statement
from tests.compare import assert_rows_equal, rows, run_sql
from tests.llm.corpus import documents, generate_text, with_conflicting_columns


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(corpus: list[tuple], queries: list[tuple], k: int) -> list[dict]:
    term_freqs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in corpus if tokenize(text)
    ]
    n_docs = len(term_freqs)
    n_terms = sum(tfs.total() for _, tfs in term_freqs)
    doc_freq = Counter(term for _, tfs in term_freqs for term in tfs)
    terms_by_query = defaultdict(set)
    expected = []
    for item_id, text in queries:
        terms_by_query[item_id].update(tokenize(text))

    def compute_score(tfs: Counter, query_terms: set) -> int:
        length_norm = 50 + 50 * tfs.total() * n_docs // n_terms
        idfs = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1))
            )
            for term in query_terms & {*tfs}
        }
        return sum(
            idf * (10**9 * tfs[term] // (1000 * tfs[term] + 20 * length_norm))
            for term, idf in idfs.items()
        )

    for item_id, query_terms in terms_by_query.items():
        hits = [
            (score, doc_id)
            for doc_id, tfs in term_freqs
            if (score := compute_score(tfs, query_terms))
        ]
        hits.sort(key=lambda hit: (-hit[0], math.inf if hit[1] is None else hit[1]))
        for rank, (score, doc_id) in enumerate(hits[:k], 1):
            expected.append(
                {"item_id": item_id, "rank": rank, "doc_id": doc_id, "score": score}
            )
    return expected


def make_queries_df(spark, queries: list[tuple]):
    return with_conflicting_columns(
        documents(spark, queries).withColumnRenamed("doc_id", "item_id"),
        "query",
        "term",
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_matches_brute_force_with_ties_duplicates_and_edge_cases(
    spark, tmp_path, monkeypatch, is_large
):
    rng = random.Random(3)
    texts = [
        f"everywhere {generate_text(rng, rng.randint(1, 90), 'abé')}"
        for _ in range(300)
    ]
    texts += [texts[0]] * 150 + [
        None,
        "",
        " ,;\0_",
        "ÉA éa Éa-EA ea_9\x7f日本\xa0語",
        "ab " * 70_000,
    ]
    rng.shuffle(texts)
    corpus = [
        *enumerate(texts, -5),
        (900, "twice"),
        (900, "twice"),
        (None, "twice"),
        (901, "twice"),
    ]
    queries = [
        (length, generate_text(rng, length, "abé").upper().replace("É", "é"))
        for length in range(1, 25)
    ]
    queries += [
        (30, max(texts, key=texts.count)),
        (31, None),
        (32, ""),
        (33, "unheard"),
        (34, "Éa,日本\xa0語 9"),
    ]
    queries += [
        (None, "twice twice"),
        queries[3],
        (5, "ab"),
        (35, generate_text(rng, 5_000, "abé")),
        (36, "everywhere"),
    ]

    if is_large:
        monkeypatch.setattr(lexical_search, "MAX_BROADCAST_BYTES", 0)
    docs = with_conflicting_columns(documents(spark, corpus), "term", "data")
    build_index(
        docs, tmp_path / "index", **({"segment_bytes": 4_000} if is_large else {})
    )
    index = read_index(spark, tmp_path / "index")
    result_df = rank_documents(
        index,
        make_queries_df(spark, queries),
        k=7,
        **({"block_terms": 500} if is_large else {}),
    )
    assert_rows_equal(result_df, brute_force_search(corpus, queries, 7))


def test_postings_are_grouped_by_stratum_and_descending_term_frequency(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "pitchledger.llm.documents.spread",
        lambda docs, *key, sized_by: docs.coalesce(1),
    )
    corpus = [(7, "a b"), (3, "a a"), (5, "a b c a a b"), (9, "b a")]
    index = {
        row["term"]: row
        for row in rows(build_index(documents(spark, corpus), tmp_path / "index"))
    }
    assert (index[None]["normalisers"], index[None]["doc_ids"]) == (
        [83, 150],
        [3, 5, 7, 9],
    )
    runs = [index["a"][name] for name in ("strata", "tfs", "sizes", "docs")]
    assert runs == [[0, 0, 1], [2, 1, 3], [1, 2, 1], [0, 2, 3, 1]]


def test_prunes_strata_that_cannot_reach_top_k():
    indices = np.arange(1_000)
    runs = PostingRuns(
        stratum=indices,
        gain=indices // 2,
        leads=indices >= 0,
        start=indices,
        size=np.ones_like(indices),
    )
    top_docs, scores, num_visited = top_k_documents(runs, indices, 1_000, k=9)
    assert (top_docs[-3:].tolist(), scores[-3:].tolist(), num_visited) == (
        [992, 993, 990],
        [496, 496, 495],
        24,
    )


def test_empty_inputs_return_no_rows(spark, tmp_path):
    empty_index = build_index(documents(spark, []), tmp_path / "nothing")
    populated_index = build_index(
        documents(spark, [(1, "a"), (2, "b")]), tmp_path / "something"
    )
    assert rows(rank_documents(empty_index, make_queries_df(spark, [(1, "a")]))) == []
    assert rows(rank_documents(populated_index, make_queries_df(spark, []))) == []


def test_plan_matches_sql_on_sample(spark, sample):
    actual = plans.benchmark_rankings(spark, sample).toArrow()
    expected = run_sql(sample, statement("benchmark_rankings"))
    assert len(expected) and actual.schema.types == expected.schema.types
    assert_rows_equal(actual.to_pylist(), expected.to_pylist())
