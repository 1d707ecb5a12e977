"""Ranked lexical search over a length-stratified inverted index, scored by BM25 in integer arithmetic.

A document's length affects its score only through an integer normaliser m. Documents with equal m form a stratum,
in which the impact of a term depends only on its term frequency tf. A term's postings are therefore grouped by
stratum, and within each stratum into runs by descending tf:

- an impact is computed once per stratum and tf, not once per posting;
- the first runs of a query's terms give an upper bound on the score of every document in their stratum;
- strata are visited by descending bound, and the search stops at the first that cannot reach the k-th best score.

Each task splits its input documents into segments of bounded size, so building the index shuffles no text, and
neither a common term nor a common length causes skew. A search shuffles the postings for each block of queries to
one task per segment and block, and Spark merges the partial top-k results. The ranking is exact.
"""

import math
from collections.abc import Iterator
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from pitchledger.distributed.batches import (
    map_batches,
    batch_by_weight,
    concat_ranges,
    find_run_starts,
)
from pitchledger.distributed.sizing import get_parallelism
from pitchledger.distributed.skew import top_n_per_key, skew_join
from pitchledger.functions.expressions import named_columns, with_columns
from pitchledger.llm.documents import NULL_DOC_ID, CheckpointStore, select_keyed_text
from pitchledger.sources.parquet import read_parquet, write_parquet

# One row per segment and term. Each run has one entry in ``strata``, ``tfs`` and ``sizes``, and as many entries in
# ``docs`` as its size. Strata and documents use segment-local indices, which the segment's metadata row (null term)
# maps to normalisers and document ids.
_POSTING_FIELDS = {
    "strata": "array<int>",
    "tfs": "array<int>",
    "sizes": "array<int>",
    "docs": "array<int>",
}
_SEGMENT_METADATA_FIELDS = {"normalisers": "array<long>", "doc_ids": "array<long>"}
_INDEX_SCHEMA = "segment long, term string, df long, " + ", ".join(
    map(" ".join, (_POSTING_FIELDS | _SEGMENT_METADATA_FIELDS).items())
)

# Query terms are broadcast up to this measured size. Above it, they are joined to the index with a shuffle.
MAX_BROADCAST_BYTES = 32 * 2**20

_TERM_PATTERN = r"r'[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'"
_LOWERCASE_EXPR = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
# The same normalization for UTF-8 bytes: lowercase ASCII letters and replace non-alphanumeric ASCII with a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_ROW_BYTES = 64
_INITIAL_STRATA = 8


def build_index(
    docs: DataFrame,
    folder: str,
    length_percent: int = 50,
    segment_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Write an inverted index of ``text`` to the new ``folder``, and return it as ``read_index`` does.

    Terms are runs of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased. A document with
    n terms has m = 100 - b + (b n N) div L, where b is ``length_percent`` and N documents have L terms in total.
    Texts that are null or have no terms are skipped. Long texts are indexed in full, in a larger segment if needed.
    Every row is a separate document, including duplicates. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    if not 0 <= length_percent <= 100:
        raise ValueError("length_percent must be from 0 to 100")
    corpus_df = select_keyed_text(docs)
    lengths_df = corpus_df.select(
        *named_columns(n=f"regexp_count(text, {_TERM_PATTERN})")
    )
    n_docs, n_terms = lengths_df.selectExpr("count_if(n > 0)", "sum(n)").first()

    def compute_normaliser(length: int) -> int:
        return 100 - length_percent + length_percent * length * n_docs // n_terms

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        chunks = batch_by_weight(
            _normalize_documents(batches),
            lambda document: len(document[1]) + _ROW_BYTES,
            segment_bytes,
        )
        for segment, chunk in enumerate(chunks, TaskContext.get().partitionId() << 32):
            ids, normalized_texts = zip(*sorted(chunk, key=itemgetter(0)))
            terms = pc.ascii_split_whitespace(
                pa.array(normalized_texts, pa.large_binary()).view(pa.large_string())
            )
            yield from _build_segment(
                segment,
                ids,
                terms,
                list(map(compute_normaliser, terms.value_lengths().to_pylist())),
            )

    write_parquet(
        map_batches(
            corpus_df.selectExpr("doc", "binary(text) AS data"),
            build_segments,
            _INDEX_SCHEMA,
        ),
        str(folder),
    )
    return read_index(docs.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an index written by ``build_index``, in this session or an earlier one."""
    return read_parquet(spark, StructType.fromDDL(_INDEX_SCHEMA), folder)


def rank_documents(
    index_df: DataFrame,
    queries: DataFrame,
    k: int = 50,
    saturation: int = 20,
    block_terms: int = 50_000,
) -> DataFrame:
    """Return each query's top ``k`` documents that score above 0: ``item_id``, 1-based ``rank``, ``doc_id``, ``score``.

    ``queries`` has an ``item_id`` and a ``text``; other columns are ignored. Each distinct query term adds
    w * ((10^9 tf) div (1000 tf + saturation * m)), where w = floor(1000 ln((2 N + 2) / (2 df + 1))) and df is the
    term's document frequency. Ties are broken by ascending ``doc_id``, nulls last.

    Rows with the same ``item_id``, including null, form one query with the union of their terms. A query without
    terms, such as a null text, returns no rows, as does any query on an empty index. Long queries are not truncated.
    Each task processes a block of queries with about ``block_terms`` terms.
    """
    if min(k, block_terms) < 1 or saturation < 0:
        raise ValueError(
            "k and block_terms must be positive, and saturation must not be negative"
        )
    checkpoints = CheckpointStore(index_df.sparkSession, "search")
    keyed_queries_df = queries.select(
        "item_id", "text", *named_columns(query="xxhash64(item_id IS NULL, item_id)")
    )
    query_terms_df = keyed_queries_df.select(
        "query",
        *named_columns(
            term=f"explode(regexp_extract_all({_LOWERCASE_EXPR}, {_TERM_PATTERN}, 0))"
        ),
    ).distinct()
    query_terms_df, metrics = checkpoints.keep_and_measure(
        query_terms_df, size="count(*)", bytes=f"sum(octet_length(term) + {_ROW_BYTES})"
    )
    n_blocks = math.ceil(metrics["size"] / block_terms) or 1

    def maybe_broadcast(df: DataFrame) -> DataFrame:
        return broadcast(df) if (metrics["bytes"] or 0) <= MAX_BROADCAST_BYTES else df

    metadata_df = index_df.where("term IS NULL")
    (n_docs,) = metadata_df.selectExpr("coalesce(sum(df), 0)").first()
    idf_expr = f"floor(1000 * ln({2 * n_docs + 2}D / (2 * sum(df) + 1)))"
    idf_df = (
        index_df.join(maybe_broadcast(query_terms_df), "term", "left_semi")
        .groupBy("term")
        .agg(*named_columns(weight=idf_expr))
    )
    block_terms_df = query_terms_df.groupBy(
        "term", *named_columns(block=f"pmod(query, {n_blocks})")
    ).agg(*named_columns(queries="collect_list(query)"))
    block_terms_df = checkpoints.keep(
        skew_join(block_terms_df, idf_df.where("weight > 0"), ["term"])
    )

    def group_by_segment_block(df: DataFrame, *columns: str):
        group_keys = ["segment", "block"]
        return (
            df.select(*group_keys, *columns)
            .repartition(get_parallelism(df), *group_keys)
            .groupBy(*group_keys)
        )

    postings = group_by_segment_block(
        index_df.join(maybe_broadcast(block_terms_df), "term"),
        "weight",
        "queries",
        *_POSTING_FIELDS,
    )
    metadata_df = group_by_segment_block(
        checkpoints.keep(
            with_columns(metadata_df, block=f"explode(sequence(0L, {n_blocks - 1}L))")
        ),
        *_SEGMENT_METADATA_FIELDS,
    )
    search = partial(_search_segment, k=k, saturation=saturation)
    candidates_df = postings.cogroup(metadata_df).applyInArrow(
        lambda left, right: search(left, right), "query long, doc long, score long"
    )
    ranked_df = top_n_per_key(candidates_df, ["query"], ["score DESC", "doc"], k)
    results_df = ranked_df.join(
        keyed_queries_df.select("query", "item_id").distinct(), "query"
    )
    return results_df.selectExpr(
        "item_id", "place AS rank", f"nullif(doc, {NULL_DOC_ID}) AS doc_id", "score"
    )


class PostingRuns(NamedTuple):
    """Posting runs as parallel arrays: stratum, score contribution (``gain``), and range in the document array.

    ``leads`` is true for the run with the highest tf of its term in its stratum.
    """

    stratum: np.ndarray
    gain: np.ndarray
    leads: np.ndarray
    start: np.ndarray
    size: np.ndarray


def top_k_documents(
    runs: PostingRuns, docs: np.ndarray, n_docs: int, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the indices and scores of the top ``k`` documents in one query's runs, and the number of strata visited."""
    upper_bounds = np.zeros(runs.stratum.max() + 1, np.int64)
    np.add.at(upper_bounds, runs.stratum[runs.leads], runs.gain[runs.leads])
    order = np.argsort(-upper_bounds)
    stratum_rank = np.argsort(order)[runs.stratum]
    scores = np.zeros(n_docs, np.int64)
    threshold = 1
    n_visited = 0
    while n_visited < (
        n_candidate_strata := np.count_nonzero(upper_bounds >= threshold)
    ):
        stop = min(2 * n_visited + _INITIAL_STRATA, n_candidate_strata)
        batch = np.flatnonzero((n_visited <= stratum_rank) & (stratum_rank < stop))
        n_visited = stop
        np.add.at(
            scores,
            docs[concat_ranges(runs.start[batch], runs.size[batch])],
            np.repeat(runs.gain[batch], runs.size[batch]),
        )
        if len(candidate_scores := scores[scores >= threshold]) >= k:
            threshold = np.partition(candidate_scores, -k)[-k]
    top_docs = np.flatnonzero(scores >= threshold)
    top_docs = top_docs[np.argsort(-scores[top_docs], kind="stable")[:k]]
    return top_docs, scores[top_docs], n_visited


def _normalize_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bytes]]:
    """Yield the id and space-separated normalized terms of each document that has at least one term."""
    for batch in batches:
        for doc_id, data in zip(batch["doc"].to_pylist(), batch["data"]):
            if normalized_text := data.as_py().translate(_NORMALIZATION_TABLE).strip():
                yield doc_id, normalized_text


def _build_segment(
    segment: int, ids: tuple[int, ...], terms: pa.ListArray, normalisers: list[int]
) -> Iterator[dict]:
    """Yield one segment's index rows. Documents must be sorted by id so that their local indices break ties."""
    unique_normalisers, doc_strata = np.unique(normalisers, return_inverse=True)
    metadata = {"normalisers": [unique_normalisers], "doc_ids": [ids]}
    yield {"segment": [segment], "term": [None], "df": [len(ids)]} | dict.fromkeys(
        _POSTING_FIELDS, [None]
    ) | metadata

    encoded_terms = terms.flatten().dictionary_encode()
    token_docs = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy())
    term_doc_keys, tf = np.unique(
        encoded_terms.indices.to_numpy().astype(np.int64) * len(ids) + token_docs,
        return_counts=True,
    )
    term, doc = np.divmod(term_doc_keys, len(ids))
    term_stratum_keys = term * len(unique_normalisers) + doc_strata[doc]
    order = np.lexsort((-tf, term_stratum_keys))
    term_stratum_keys = term_stratum_keys[order]
    tf = tf[order]
    doc = doc[order]
    run_starts = np.flatnonzero(
        np.diff(term_stratum_keys, prepend=-1) | np.diff(tf, prepend=-1)
    )

    def group_by_term(values: np.ndarray, term_ids: np.ndarray) -> pa.ListArray:
        offsets = np.append(find_run_starts(term_ids), len(values))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), values.astype(np.int32)
        )

    yield dict.fromkeys(
        _SEGMENT_METADATA_FIELDS,
        pa.nulls(len(encoded_terms.dictionary), pa.list_(pa.int64())),
    ) | {
        "segment": np.full(len(encoded_terms.dictionary), segment),
        "term": encoded_terms.dictionary,
        "df": np.bincount(term),
        "strata": group_by_term(doc_strata[doc[run_starts]], term[run_starts]),
        "tfs": group_by_term(tf[run_starts], term[run_starts]),
        "sizes": group_by_term(np.diff(run_starts, append=len(doc)), term[run_starts]),
        "docs": group_by_term(doc, term),
    }


def _search_segment(
    postings: pa.Table, legend: pa.Table, k: int, saturation: int
) -> pa.Table:
    """Return one segment's top ``k`` documents for each query in a block. ``legend`` is the segment's metadata row."""
    results = [np.zeros((3, 0), np.int64)]
    if len(postings):
        normalisers, ids = (
            _flatten_to_numpy(legend[name]) for name in _SEGMENT_METADATA_FIELDS
        )
        stratum, tf, size, docs = (
            _flatten_to_numpy(postings[name]) for name in _POSTING_FIELDS
        )
        run_counts, query_counts = (
            pc.list_value_length(postings[name]).to_numpy()
            for name in ("tfs", "queries")
        )
        first_runs = np.cumsum(run_counts) - run_counts

        stratum_tf_pairs = pa.array(
            stratum.astype(np.int64) << 32 | tf
        ).dictionary_encode()
        pair_stratum, pair_tf = np.divmod(stratum_tf_pairs.dictionary.to_numpy(), 2**32)
        impacts = (
            10**9 * pair_tf // (1000 * pair_tf + saturation * normalisers[pair_stratum])
        )
        run_scores = (
            np.repeat(postings["weight"].to_numpy(), run_counts)
            * impacts[stratum_tf_pairs.indices.to_numpy()]
        )
        is_max_tf = np.diff(stratum, prepend=-1) != 0
        is_max_tf[first_runs] = True
        runs = PostingRuns(stratum, run_scores, is_max_tf, np.cumsum(size) - size, size)

        queries = _flatten_to_numpy(postings["queries"])
        order = np.argsort(queries)
        queries = queries[order]
        terms = np.repeat(np.arange(len(postings)), query_counts)[order]
        starts = find_run_starts(queries)
        for query, query_terms in zip(queries[starts], np.split(terms, starts[1:])):
            run_indices = concat_ranges(
                first_runs[query_terms], run_counts[query_terms]
            )
            top_docs, scores, _ = top_k_documents(
                PostingRuns(*(field[run_indices] for field in runs)), docs, len(ids), k
            )
            results.append(
                np.array([np.full(len(top_docs), query), ids[top_docs], scores])
            )
    return pa.table(list(np.concatenate(results, axis=1)), ["query", "doc", "score"])


def _flatten_to_numpy(list_array: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy()
