"""Exact substring deduplication using suffix arrays built by bucket-pointer refinement.

Spark partitions the suffixes so that those with a long common prefix are co-located (see ``excerpts``). Each task sorts
its own following Schürmann and Stoye, "An Incomplex Algorithm for Fast Suffix Array Construction" (2007): suffixes
are bucketed by their first q-gram, and each bucket is refined by sorting on the bucket pointers of later suffixes. The
updated pointers feed the next refinement, so the sorted prefix length doubles each round.

Identical windows have the same offset from their anchor. With all anchors aligned to multiples of q, it is enough to
sort every q-th suffix, then refine on the few bytes before and after each window's whole q-grams.
"""

from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pitchledger.distributed.batches import find_run_starts
from pitchledger.llm.documents import DOC_KEY, unpack_rows
from pitchledger.llm.excerpts import (
    BYTE_TOKENIZER,
    MAX_EXCERPTS_PER_ANCHOR,
    WORD_TOKENIZER,
    WindowSearch,
)
from pitchledger.llm.hashing import doubling_steps

# Each q-gram fits in one 64-bit integer.
_QGRAM_SIZE = 8
_EXCERPTS_PER_ARRAY = 1_000


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 400,
    max_anchor_excerpts: int = MAX_EXCERPTS_PER_ANCHOR,
    passage_words: int = 0,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``length`` bytes that occurs more than once in the corpus.

    Adds ``n_bytes``, the maximal ``removed_spans`` as byte offsets, and the remaining bytes as ``kept``. That column
    is binary, since a span boundary may fall inside a character. All occurrences are removed, so ids and id ties do
    not affect the result. Repeats within a document count and may overlap, but never cross document boundaries. A
    duplicate row counts as a second occurrence of its text. Null, empty and short texts are unchanged; long texts are
    searched in full.

    A long passage of short words can be under ``length`` bytes, in which case it is retained. Set ``passage_words``
    to detect these too. A second, word-level search then adds ``n_shared_words``: the number of words covered by a
    passage of that length that also occurs in a document with a different id. This search removes nothing.
    """
    if length < 2 * _QGRAM_SIZE:
        raise ValueError(f"length must be at least {2 * _QGRAM_SIZE}")
    find_spans = partial(_find_repeated_spans, length=length)
    rows = WindowSearch(
        BYTE_TOKENIZER,
        length,
        "copies > 1",
        find_spans,
        _EXCERPTS_PER_ARRAY,
        max_anchor_excerpts,
    ).remove(docs)
    output_columns = {
        "n_bytes": "cut.symbols",
        "removed_spans": "cut.spans",
        "kept": "cut.kept",
    }
    if passage_words > 0:
        find_spans = partial(_find_shared_passages, length=passage_words)
        is_shared = "first_doc < last_doc"
        passage_search = WindowSearch(
            WORD_TOKENIZER,
            passage_words,
            is_shared,
            find_spans,
            _EXCERPTS_PER_ARRAY,
            max_anchor_excerpts,
        )
        rows = rows.join(passage_search.find(docs), DOC_KEY, "left")
        output_columns["n_shared_words"] = "coalesce(covered, 0)"
    return unpack_rows(rows, **output_columns)


class SuffixBuckets(NamedTuple):
    """The unresolved part of a suffix array: ordered suffixes, each with a pointer to the start of its bucket."""

    suffixes: np.ndarray
    pointers: np.ndarray

    def where(self, mask: np.ndarray) -> Self:
        return SuffixBuckets(self.suffixes[mask], self.pointers[mask])

    def refined(self, keys: np.ndarray) -> Self:
        """Sort and split each bucket by ``keys``, skipping the sort for buckets whose keys are all equal."""
        is_start = _mark_run_starts(self.pointers)
        positions = np.arange(len(keys))
        bucket_starts = np.maximum.accumulate(positions * is_start)
        needs_sort = np.zeros(len(keys), bool)
        needs_sort[bucket_starts[_mark_run_starts(keys) & ~is_start]] = True
        to_sort = np.flatnonzero(needs_sort[bucket_starts])
        order = positions.copy()
        order[to_sort] = to_sort[np.lexsort((keys[to_sort], bucket_starts[to_sort]))]
        new_bucket_starts = np.maximum.accumulate(
            positions * (is_start | _mark_run_starts(keys[order]))
        )
        return SuffixBuckets(
            self.suffixes[order], self.pointers + new_bucket_starts - bucket_starts
        )

    def tied(self) -> Self:
        """Drop singleton buckets, keeping only the suffixes that are still tied."""
        is_start = _mark_run_starts(self.pointers)
        return self.where(~(is_start & np.roll(is_start, -1)))


def find_tied_suffixes(qgrams: np.ndarray, depth: int) -> SuffixBuckets:
    """Return the buckets of suffixes that share their first ``depth`` q-grams, in lexicographic order."""
    order = np.argsort(qgrams)
    buckets = SuffixBuckets(
        order,
        np.maximum.accumulate(np.arange(len(qgrams)) * _mark_run_starts(qgrams[order])),
    )
    pointer_by_suffix = -1 - np.arange(len(qgrams) + depth)
    for offset in doubling_steps(depth):
        pointer_by_suffix[buckets.suffixes] = buckets.pointers
        buckets = buckets.tied()
        buckets = buckets.refined(pointer_by_suffix[buckets.suffixes + offset])
    return buckets.tied()


def _mark_run_starts(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def _find_repeated_spans(excerpts: pa.Table, length: int) -> dict:
    """Return the spans covered by windows that occur more than once, taking each excerpt's ``copies`` into account."""
    sizes = excerpts["size"].to_numpy()
    left_padding = -excerpts["lead"].to_numpy() % _QGRAM_SIZE
    right_padding = -(left_padding + sizes) % _QGRAM_SIZE
    excerpt_ends = np.cumsum(left_padding + sizes + right_padding) - right_padding
    excerpt_starts = excerpt_ends - sizes
    padded = zip(
        left_padding.tolist(), excerpts["data"].to_pylist(), right_padding.tolist()
    )
    text = b"".join(bytes(left) + data + bytes(right) for left, data, right in padded)
    qgrams = np.ndarray(len(text) - _QGRAM_SIZE + 1, ">u8", text, strides=1)
    row_by_qgram = np.repeat(
        np.arange(len(sizes)), (left_padding + sizes + right_padding) // _QGRAM_SIZE
    )

    depth = (length + 1) // _QGRAM_SIZE - 1
    aligned = find_tied_suffixes(qgrams[::_QGRAM_SIZE].astype(np.uint64), depth)
    min_start = excerpt_starts[row_by_qgram[aligned.suffixes]]
    max_start = excerpt_ends[row_by_qgram[aligned.suffixes]] - length
    is_repeated = np.zeros(len(text), bool)
    for shift in range(_QGRAM_SIZE):
        starts = aligned.suffixes * _QGRAM_SIZE - shift
        windows = SuffixBuckets(starts, aligned.pointers).where(
            (min_start <= starts) & (starts <= max_start)
        )
        for offset in [
            0,
            *range(
                length - _QGRAM_SIZE, shift + (depth - 1) * _QGRAM_SIZE, -_QGRAM_SIZE
            ),
        ]:
            windows = windows.refined(
                qgrams[windows.suffixes + offset].astype(np.uint64)
            ).tied()
        is_repeated[windows.suffixes] = True
    has_duplicates = excerpts["copies"].to_numpy() > 1
    for begin, end in zip(
        excerpt_starts[has_duplicates].tolist(), excerpt_ends[has_duplicates].tolist()
    ):
        is_repeated[begin : end - length + 1] = True

    boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False))
    row = row_by_qgram[boundaries[::2] // _QGRAM_SIZE]
    start = boundaries[::2] - excerpt_starts[row]
    stop = boundaries[1::2] - 1 + length - excerpt_starts[row]
    return {
        "row": row,
        "start": start,
        "stop": stop,
        "since": pa.nulls(len(row), pa.int64()),
    }


def _find_shared_passages(excerpts: pa.Table, length: int) -> dict:
    """Return the spans covered by word windows that occur in multiple documents, treating each word as one q-gram."""
    sizes = excerpts["size"].to_numpy()
    words = pc.split_pattern(excerpts["data"].combine_chunks(), " ").flatten()
    row_by_word = np.repeat(np.arange(len(sizes)), sizes)
    excerpt_ends = np.cumsum(sizes)
    windows = find_tied_suffixes(words.dictionary_encode().indices.to_numpy(), length)
    windows = windows.where(
        windows.suffixes + length <= excerpt_ends[row_by_word[windows.suffixes]]
    )
    first_doc, last_doc = (
        excerpts[name].to_numpy()[row_by_word] for name in ("first_doc", "last_doc")
    )
    bucket_starts = find_run_starts(windows.pointers)
    for doc_ids, reducer in ((first_doc, np.minimum), (last_doc, np.maximum)):
        bucket_doc_ids = reducer.reduceat(doc_ids[windows.suffixes], bucket_starts)
        doc_ids[windows.suffixes] = np.repeat(
            bucket_doc_ids, np.diff(bucket_starts, append=len(windows.suffixes))
        )
    is_shared = (first_doc < last_doc) & (
        np.arange(len(row_by_word)) + length <= excerpt_ends[row_by_word]
    )

    run_starts = find_run_starts(np.where(is_shared, row_by_word, -1))
    start = run_starts[is_shared[run_starts]]
    end = np.append(run_starts[1:], len(row_by_word))[is_shared[run_starts]]
    row = row_by_word[start]
    excerpt_start = (excerpt_ends - sizes)[row_by_word[start]]
    return {
        "row": row,
        "start": start - excerpt_start,
        "stop": end - 1 + length - excerpt_start,
        "since": first_doc[start],
    }
