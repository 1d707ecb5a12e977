"""Vectorised token counting for byte-level BPE.

Each batch of texts is split into pre-tokens with array operations, and each distinct pre-token becomes one row of a
ragged array of symbols. Each pass merges the lowest-ranked pair in all rows at once and drops rows with no mergeable
pair. A row's final length is its token count; token ids and strings are never materialised.

A pre-token is further split into rows between any two adjacent bytes that no merge can join. This does not affect the
count, and a very long pre-token then needs only as many passes as its longest row.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from pitchledger.distributed.batches import batch_by_weight
from pitchledger.distributed.sizing import spread
from pitchledger.llm.documents import DOC_KEY, pack_with_key, unpack_rows

_BATCH_CHARACTERS = 2**21
_UNSEEN, _LETTER, _NUMBER, _SPACE, _OTHER = range(5)
_SAMPLE_CHAR_BY_CLASS = {_LETTER: "a", _NUMBER: "1", _SPACE: "\n"}
# Suffixes that form a single pre-token with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# A space between two word characters always starts a pre-token, so long texts can safely be split there.
_SAFE_SPLIT_PATTERN = re.compile(r"(?<=\w) (?=\w)")
_NO_MERGE_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """BPE lookup tables: the symbol id per byte, merge pairs in rank order, their merged symbols, and added tokens.

    ``joinable[a, b]`` is true if any merge joins a symbol ending in byte a to one starting with byte b.
    """

    byte_symbols: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    added: re.Pattern
    joinable: np.ndarray

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a tokenizer JSON file on the driver. Raises ``ValueError`` unless it is plain byte-level BPE."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        unsupported_options = [
            spec["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if (
            model["type"] != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or any(unsupported_options)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = model["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        # In the file, printable Latin-1 bytes map to themselves and the rest map to code points from 256 upwards.
        non_printable = [
            byte
            for byte in range(256)
            if byte <= 32 or 127 <= byte <= 160 or byte == 173
        ]
        alphabet = [
            chr(256 + non_printable.index(byte) if byte in non_printable else byte)
            for byte in range(256)
        ]
        added_longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        byte_by_char = {char: byte for byte, char in enumerate(alphabet)}
        joinable = np.zeros((256, 256), bool)
        for left, right in merges:
            joinable[byte_by_char[left[-1]], byte_by_char[right[0]]] = True
        return cls(
            np.array([vocab[char] for char in alphabet], np.int32),
            pd.Index(
                [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
            ),
            np.array([vocab[left + right] for left, right in merges], np.int32),
            re.compile("|".join(map(re.escape, added_longest_first)) or "(?!)"),
            joinable,
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = self.pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(indices < 0, _NO_MERGE_RANK, indices).astype(np.int32)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, matching the count that the ``tokenizers`` library produces for each full text.

    No special tokens are inserted, and no truncation or padding is applied. Each occurrence of an added token counts
    as one token. Null and empty texts have zero tokens. Document ids do not affect the result.
    """
    vocabulary = Vocabulary.load(tokenizer_path)

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        class_cache = np.full(0x110000, _UNSEEN, np.uint8)
        return (
            pa.array(count_tokens_per_text(texts, vocabulary, class_cache))
            for texts in batches
        )

    rows = spread(pack_with_key(docs), *DOC_KEY, sized_by=docs)
    return unpack_rows(
        rows.withColumn("tokens", arrow_udf(count_batch_tokens, "long")("row.text")),
        n_tokens="tokens",
    )


def count_tokens_per_text(
    texts: pa.Array, vocabulary: Vocabulary, class_cache: np.ndarray
) -> np.ndarray:
    """Return the token count of each text. ``class_cache`` caches each code point's character class across calls."""
    totals = np.zeros(len(texts), np.int64)

    def iter_chunks() -> Iterator[tuple[int, str]]:
        for row, text in enumerate(texts):
            parts = vocabulary.added.split(text.as_py() or "")
            totals[row] += len(parts) - 1
            for part in filter(None, parts):
                start = 0
                while split_match := _SAFE_SPLIT_PATTERN.search(
                    part, start + _BATCH_CHARACTERS
                ):
                    yield row, part[start : (start := split_match.start())]
                yield row, part[start:]

    for batch in batch_by_weight(
        iter_chunks(), lambda chunk: len(chunk[1]), _BATCH_CHARACTERS
    ):
        rows, chunks = zip(*batch)
        pre_tokens, chunk_starts = _pre_tokenize(chunks, class_cache)
        encoded = pre_tokens.dictionary_encode()
        token_counts = _count_symbols_after_merges(encoded.dictionary, vocabulary)
        np.add.at(
            totals,
            list(rows),
            np.add.reduceat(token_counts[encoded.indices.to_numpy()], chunk_starts),
        )
    return totals


def _pre_tokenize(
    chunks: tuple[str, ...], class_cache: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the UTF-8 pre-tokens of all chunks, and the index of each chunk's first pre-token.

    A pre-token is a contraction; a run of letters, numbers or other characters with an optional leading space; or a
    run of whitespace, excluding its last character if a word follows.
    """
    text = "".join(chunks)
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    classes = _classify_code_points(code_points, class_cache)
    chunk_offsets = np.cumsum([0, *map(len, chunks)])
    is_chunk_boundary = np.zeros(len(code_points) + 1, bool)
    is_chunk_boundary[chunk_offsets] = True

    is_start = is_chunk_boundary.copy()
    is_space_before_word = (
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_chunk_boundary[1:-1]
    )
    is_start[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
    is_start[:-2] |= is_space_before_word
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for contraction in _CONTRACTIONS:
        positions = apostrophes
        for step, letter in enumerate(contraction, 1):
            positions = positions[~is_chunk_boundary[positions + step]]
            positions = positions[code_points[positions + step] == ord(letter)]
        is_start[positions + 1], is_start[positions + len(contraction) + 1] = (
            False,
            True,
        )

    char_offsets = np.flatnonzero(is_start)
    multibyte = np.flatnonzero(code_points > 0x7F)
    extra_bytes = np.append(
        0,
        np.cumsum(
            1
            + (code_points[multibyte] > 0x7FF).astype(int)
            + (code_points[multibyte] > 0xFFFF)
        ),
    )
    byte_offsets = char_offsets + extra_bytes[np.searchsorted(multibyte, char_offsets)]
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(text.encode())]
    return pa.Array.from_buffers(
        pa.large_binary(), len(char_offsets) - 1, buffers
    ), np.searchsorted(char_offsets, chunk_offsets[:-1])


def _classify_code_points(
    code_points: np.ndarray, class_cache: np.ndarray
) -> np.ndarray:
    """Return the character class of each code point.

    Cache misses are resolved with the library's own pre-tokenizer, since Unicode versions disagree on some characters.
    """
    classes = class_cache[code_points]
    if classes.all():
        return classes
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for code_point in np.unique(code_points[classes == _UNSEEN]).tolist():
        matches = (
            char_class
            for char_class, sample in _SAMPLE_CHAR_BY_CLASS.items()
            if len(split(sample + chr(code_point))) == 1
        )
        class_cache[code_point] = next(matches, _OTHER)
    return class_cache[code_points]


def _count_symbols_after_merges(
    pre_tokens: pa.Array, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the number of symbols left in each pre-token after applying all BPE merges."""
    _, offsets, data = pre_tokens.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(pre_tokens) + 1)
    data = np.frombuffer(data, np.uint8, offsets[-1])
    symbols = vocabulary.byte_symbols[data]
    ranks = vocabulary.ranks(symbols, np.roll(symbols, -1))
    is_boundary = np.pad(~vocabulary.joinable[data[:-1], data[1:]], 1)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    sizes = np.diff(boundaries)
    rows = np.arange(len(sizes))
    symbol_counts = sizes.copy()
    while len(rows):
        ends = np.cumsum(sizes)
        ranks[ends - 1] = _NO_MERGE_RANK
        min_ranks = np.minimum.reduceat(ranks, ends - sizes)
        is_active = min_ranks != _NO_MERGE_RANK
        target_ranks = np.repeat(np.where(is_active, min_ranks, -1), sizes)
        matches = np.flatnonzero(ranks == target_ranks)
        # Where matches overlap, as in "aaa", merge every other one starting from the left.
        run_starts = np.maximum.accumulate(matches * (np.diff(matches, prepend=-2) > 1))
        matches = matches[(matches - run_starts) % 2 == 0]

        symbols[matches] = symbols[matches + 1] = vocabulary.merged[ranks[matches]]
        ranks[matches - 1] = vocabulary.ranks(symbols[matches - 1], symbols[matches])
        ranks[matches] = vocabulary.ranks(
            symbols[matches], symbols.take(matches + 2, mode="clip")
        )
        keep_mask = target_ranks >= 0
        keep_mask[matches + 1] = False
        symbols = symbols[keep_mask]
        ranks = ranks[keep_mask]
        sizes = (sizes - np.diff(np.searchsorted(matches, ends), prepend=0))[is_active]
        rows = rows[is_active]
        symbol_counts[rows] = sizes
    return np.add.reduceat(symbol_counts, np.searchsorted(boundaries, offsets[:-1]))
