"""Deduplicate passages across documents using sharded Aho-Corasick automata.

The phrases of a large corpus do not fit in a single automaton, and streaming all text through every shard would cost
the corpus size times the number of shards. Instead, phrases are sharded by anchor and each document is split into
excerpts, each routed to the only shard that can hold matching phrases (see ``excerpts``). A shard verifies which
passages occur in multiple documents, compiles them into an automaton, and scans its excerpts for every occurrence.
"""

from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pitchledger.distributed.batches import find_run_starts
from pitchledger.llm.documents import unpack_rows
from pitchledger.llm.excerpts import (
    MAX_EXCERPTS_PER_ANCHOR,
    WORD_TOKENIZER,
    WindowSearch,
)
from pitchledger.llm.hashing import window_hashes

# The automaton scans a node's edges linearly, so small shards are fastest.
_EXCERPTS_PER_SHARD = 400
# Each distinct word in a shard is encoded as one code point. This many are available, excluding the separator.
_MAX_CODE_POINT = 0x10FFFF


def remove_repeated_phrases(
    docs: DataFrame, words: int = 50, max_anchor_excerpts: int = MAX_EXCERPTS_PER_ANCHOR
) -> DataFrame:
    """Remove every word covered by a sequence of ``words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Adds ``n_words``, the maximal
    ``removed_spans`` as word offsets, and ``kept``, the remaining words joined by single spaces. The first document
    containing a passage retains every occurrence of it. Rows with the same id, such as duplicate rows, are not
    deduplicated against each other. Nothing is removed from null, empty or short texts; long texts are searched in full.
    """
    max_excerpts = _MAX_CODE_POINT // (4 * words) if words > 0 else 0
    if not max_excerpts:
        raise ValueError(f"words must be between 1 and {_MAX_CODE_POINT // 4}")
    search = WindowSearch(
        WORD_TOKENIZER,
        words,
        recurs="first_doc < last_doc",
        search=partial(_locate_phrases, length=words),
        lot_rows=min(_EXCERPTS_PER_SHARD, max_excerpts),
        max_anchor_excerpts=min(max_anchor_excerpts, max_excerpts),
    )
    deduplicated_df = search.remove(docs, "since < doc")
    return unpack_rows(
        deduplicated_df,
        n_words="cut.symbols",
        removed_spans="cut.spans",
        kept="string(cut.kept)",
    )


def _locate_phrases(excerpts: pa.Table, length: int) -> dict:
    """Find every occurrence of a repeated passage in the excerpts of one shard."""
    tokens = pc.split_pattern(excerpts["data"].combine_chunks(), " ")
    sizes = excerpts["size"].to_numpy()
    token_ids = np.insert(
        tokens.flatten().dictionary_encode().indices.to_numpy() + 1, np.cumsum(sizes), 0
    )
    token_rows = np.repeat(np.arange(len(sizes)), sizes + 1)
    excerpt_ends = np.cumsum(sizes + 1) - 1
    window_starts = np.flatnonzero(
        np.arange(len(token_ids)) + length <= excerpt_ends[token_rows]
    )
    first_docs, last_docs = (
        excerpts[name].to_numpy()[token_rows[window_starts]]
        for name in ("first_doc", "last_doc")
    )
    starts, last_starts, min_doc_ids = _find_repeated_passages(
        window_starts,
        window_hashes(token_ids, length)[window_starts],
        first_docs,
        last_docs,
    )
    stops = last_starts + length

    encoded_text = (
        token_ids.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for phrase_id, (start, stop) in enumerate(zip(starts.tolist(), stops.tolist())):
        automaton.add_word(encoded_text[start:stop], phrase_id)
    automaton.make_automaton()
    match_ends, phrase_ids = (
        np.array(list(automaton.iter(encoded_text)) if len(starts) else [], np.int64)
        .reshape(-1, 2)
        .T
    )

    match_rows = token_rows[match_ends]
    stop = match_ends + 1 - (excerpt_ends - sizes)[match_rows]
    return {
        "row": match_rows,
        "start": stop - (stops - starts)[phrase_ids],
        "stop": stop,
        "since": min_doc_ids[phrase_ids],
    }


def _find_repeated_passages(
    window_starts: np.ndarray,
    hashes: np.ndarray,
    first_docs: np.ndarray,
    last_docs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first and last window of one occurrence of each repeated passage, and its smallest document id.

    A passage is a chain of consecutive windows that occur in multiple documents and always occur together. Wherever
    one of its windows occurs, the automaton therefore matches the whole passage.
    """
    order = np.argsort(hashes)
    group_starts = find_run_starts(hashes[order])
    counts = np.diff(group_starts, append=len(order))
    group_ids = np.empty_like(order)
    group_ids[order] = np.repeat(np.arange(len(group_starts)), counts)

    def min_per_group(values: np.ndarray) -> np.ndarray:
        return np.minimum.reduceat(values[order], group_starts)

    def max_per_group(values: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(values[order], group_starts)

    next_group_ids = np.where(
        np.diff(window_starts, append=-1) == 1, np.roll(group_ids, -1), -1
    )
    successor = min_per_group(next_group_ids)
    min_doc_ids = min_per_group(first_docs)
    extends_chain = (
        (successor >= 0)
        & (successor == max_per_group(next_group_ids))
        & (counts[successor] == counts)
    )
    first_occurrences = np.sort(
        min_per_group(np.arange(len(order)))[min_doc_ids < max_per_group(last_docs)]
    )
    is_chain_end = ~extends_chain[group_ids[first_occurrences]]
    chain_starts = first_occurrences[np.roll(is_chain_end, 1)]
    chain_ends = first_occurrences[is_chain_end]
    return (
        window_starts[chain_starts],
        window_starts[chain_ends],
        min_doc_ids[group_ids[chain_starts]],
    )
