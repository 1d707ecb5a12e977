"""Language identification with one interpolated Kneser-Ney character model per language.

Spark counts the character n-grams of all training texts and estimates every order from the full counts (Chen and
Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling", 1998). Only then are the models pruned to
sorted hash arrays that are serialized with the tasks; the probability mass of a pruned n-gram backs off to the next
lower order. A text is assigned the language with the lowest cross-entropy in bits per character. It is rejected if
that cross-entropy exceeds the language's threshold, which is calibrated on a 10% holdout of the training texts.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, percentile, sqrt

from pitchledger.distributed.batches import map_batches, batch_by_weight
from pitchledger.distributed.sizing import spread
from pitchledger.distributed.skew import skew_join
from pitchledger.functions.expressions import named_columns, sum_columns, with_columns
from pitchledger.llm.documents import (
    DOC_KEY,
    CheckpointStore,
    pack_with_key,
    unpack_rows,
)
from pitchledger.llm.hashing import window_hashes

log = logging.getLogger(__name__)

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_CHARACTERS_PER_CHUNK = 2**20
# Characters unseen in a language back off to a uniform distribution over an alphabet of this size.
_ALPHABET_SIZE = 2**12
# Below about this many characters, sampling noise affects a text's cross-entropy more than its style does.
_SHORT_TEXT_LENGTH = 100
# Map ASCII control characters to a space and every digit to "0".
_NORMALIZATION_TABLE = np.array(
    [32 if code < 32 else 48 if 48 <= code <= 57 else code for code in range(64)],
    np.uint32,
)
_PREDICTION_SCHEMA = "language int, entropy double, score double, characters long"


class HashArray(NamedTuple):
    """Lookup table sorted by ascending hash. The last hash is a sentinel greater than all others."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.hashes, hashes)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class NgramLevel(NamedTuple):
    """One model order: discounted n-gram probabilities (``shares``) and per-context backoff weights (``rests``)."""

    shares: HashArray
    rests: HashArray


@dataclass(frozen=True)
class LanguageModels:
    """Per-language n-gram ``levels`` (unigrams first) and median cross-entropy (``usual``).

    ``tolerance`` is the maximum excess cross-entropy at which a text is still accepted.
    """

    order: int
    languages: list[str]
    levels: list[list[NgramLevel]]
    usual: list[float]
    tolerance: float

    def bits(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, per language, the surprisal in bits of each n-gram's last character. Each column is one n-gram."""
        hashes = [
            _hash_ngrams_and_contexts(ngrams[-length:])
            for length in range(1, self.order + 1)
        ]
        for levels in self.levels:
            probability = 1 / _ALPHABET_SIZE
            for level, (ngram_hashes, context_hashes) in zip(levels, hashes):
                probability = (
                    level.shares.get(ngram_hashes, 0)
                    + level.rests.get(context_hashes, 1) * probability
                )
            yield -np.log2(probability)


def train_language_models(
    labelled_df: DataFrame,
    order: int = 4,
    max_grams: int = 1_000_000,
    false_rejections: float = 0.001,
    margin: float = 0.5,
) -> LanguageModels:
    """Train on the full ``text`` of every row that contains a letter and has a non-null ``lang``.

    All unigrams are retained. Each higher order is limited to ``max_grams`` n-grams in total, split equally between
    the languages and filled with their most frequent n-grams. If any are pruned, a warning reports the percentage of
    occurrences they account for.

    The rejection threshold targets a false rejection rate of ``false_rejections``, but is at least ``margin`` bits
    above a language's median. This floor matters when there are too few texts to estimate such an extreme quantile.
    """
    samples_df = labelled_df.selectExpr("string(lang) AS lang", "text").where(
        r"lang IS NOT NULL AND text RLIKE '\\p{L}'"
    )
    # Split by text hash so that duplicates cannot leak between the training and holdout sets.
    samples_df = with_columns(
        spread(samples_df, sized_by=labelled_df), aside="pmod(xxhash64(text), 10) = 0"
    )
    with CheckpointStore(labelled_df.sparkSession, "languages") as checkpoints:
        schema = "lang string, aside boolean, gram binary, count long"
        raw_counts_df = map_batches(
            samples_df, partial(_count_ngrams, order=order), schema
        )
        raw_counts_df = checkpoints.keep(
            raw_counts_df.groupBy("lang", "aside", "gram").agg(*sum_columns("count"))
        )
        # A language that only has holdout texts is trained on those.
        holdout_flags = (
            raw_counts_df.groupBy("lang")
            .agg(*named_columns(aside="min(aside)"))
            .take(MAX_LANGUAGES + 1)
        )
        if len(holdout_flags) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        languages = sorted(language for language, _ in holdout_flags)
        is_training = ~col("aside") | col("lang").isin(
            [language for language, holdout_only in holdout_flags if holdout_only]
        )
        counts_df = checkpoints.keep(
            _count_all_orders(raw_counts_df.where(is_training), order)
        )
        ngrams = _apply_kneser_ney(
            counts_df,
            _keep_most_frequent(counts_df, max_grams // max(len(languages), 1)),
        ).toArrow()
        _log_pruning(
            raw_counts_df.where(is_training), ngrams.filter(pc.field("length") == order)
        )
        levels = [
            _build_levels(ngrams.filter(pc.field("lang") == language), order)
            for language in languages
        ]
        models = LanguageModels(
            order, languages, levels, usual=[0.0] * len(languages), tolerance=np.inf
        )

        holdout_df = _with_prediction(samples_df.where("aside"), models, "text")
        holdout_df = checkpoints.keep(
            holdout_df.select(
                "lang", "guess.*", *named_columns(content="xxhash64(text)")
            ).distinct()
        )
        holdout_df = holdout_df.where(
            col("lang") == _lookup_by_language(languages, "string")
        )
        medians = dict(
            holdout_df.rollup("lang").agg(expr("median(round(entropy, 3))")).collect()
        )
        if medians.get(None) is None:
            return models
        models = replace(
            models,
            usual=[medians.get(language, medians[None]) for language in languages],
        )
        (threshold,) = holdout_df.agg(
            percentile(F.round(_excess_entropy(models), 3), 1 - false_rejections)
        ).first()
    return replace(models, tolerance=max(threshold, margin))


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, its ``cross_entropy`` in bits per character, and ``rejected``.

    The prediction uses the full text and no other column. Ties go to the first language in code point order. A
    rejected text still reports its closest language. A text that is null or has no letters is labelled ``und`` with
    score 0 and rejected, as is every text if ``models`` contains no languages.
    """
    return unpack_rows(
        _judged(docs, models),
        lang_pred=f"coalesce(name, '{UNDETERMINED}')",
        score="coalesce(score, 0)",
        cross_entropy="entropy",
        rejected="NOT accepted",
    )


def drop_rejected(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return the rows that ``identify_languages`` does not reject."""
    return unpack_rows(_judged(docs, models).where("accepted"))


def _judged(docs: DataFrame, models: LanguageModels) -> DataFrame:
    predictions_df = _with_prediction(
        spread(pack_with_key(docs), *DOC_KEY, sized_by=docs), models, "row.text"
    ).select("row", "guess.*")
    is_accepted = coalesce(_excess_entropy(models) <= models.tolerance, lit(False))
    return predictions_df.withColumns(
        {
            "name": _lookup_by_language(models.languages, "string"),
            "accepted": is_accepted,
        }
    )


def _count_all_orders(raw_counts_df: DataFrame, order: int) -> DataFrame:
    """Return the ``count`` of n-grams of every ``length``.

    Lower orders use continuation counts: the number of distinct characters that precede the n-gram.
    """
    exploded_df = raw_counts_df.selectExpr(
        "*", f"explode(sequence(1, {order})) AS length"
    )
    # N-grams are UTF-32 encoded, so each character is four bytes.
    extended_df = exploded_df.where(f"length < {order}").selectExpr(
        "lang", "length", "substring(gram, -4 * length - 4) AS gram"
    )
    continuation_df = (
        extended_df.distinct()
        .groupBy("lang", "length", *named_columns(gram="substring(gram, 5)"))
        .count()
    )
    counts_df = continuation_df.unionByName(
        exploded_df.where(f"length = {order}").select(*continuation_df.columns)
    )
    return with_columns(counts_df, context="substring(gram, 1, 4 * length - 4)")


def _keep_most_frequent(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return all unigrams and, per language and higher order, up to ``limit`` of the most frequent n-grams.

    The cutoff comes from a histogram of the counts. N-grams with similar counts are ranked by hash.
    """
    bucketed_df = with_columns(
        counts_df, band="int(log2(count)) * 16 + pmod(hash(gram), 16)"
    )
    histogram_df = bucketed_df.groupBy("lang", "length", "band").agg(
        *named_columns(grams="count(*)")
    )
    histogram_df = with_columns(
        histogram_df,
        up_to="sum(grams) OVER (PARTITION BY lang, length ORDER BY band DESC)",
    )
    return skew_join(
        bucketed_df,
        histogram_df.where(f"length = 1 OR up_to <= {limit}"),
        ["lang", "length", "band"],
    )


def _apply_kneser_ney(counts_df: DataFrame, retained_df: DataFrame) -> DataFrame:
    """Compute the discounted probability (``share``) of each retained n-gram given its context.

    Context totals and discounts are estimated from the unpruned counts.
    """
    count_of_counts_df = counts_df.groupBy("lang", "length").agg(
        *named_columns(once="count_if(count = 1)", twice="count_if(count = 2)")
    )
    discounts_df = with_columns(
        count_of_counts_df,
        discount="IF(once > 0 AND twice > 0, once / (once + 2 * twice), 0.75D)",
    )
    totals_df = counts_df.groupBy("lang", "context").agg(
        *named_columns(total="sum(count)")
    )
    joined_df = skew_join(
        skew_join(retained_df, totals_df, ["lang", "context"]),
        discounts_df,
        ["lang", "length"],
    )
    return joined_df.selectExpr(
        "lang", "length", "gram", "count", "(count - discount) / total AS share"
    )


def _log_pruning(raw_counts_df: DataFrame, retained_ngrams: pa.Table) -> None:
    (total_count,) = raw_counts_df.selectExpr("coalesce(sum(count), 0)").first()
    if (
        pruned_count := total_count
        - pc.sum(retained_ngrams["count"], min_count=0).as_py()
    ):
        log.warning(
            "max_grams prunes n-grams with %.2f%% of all %d occurrences",
            100 * pruned_count / total_count,
            total_count,
        )


def _build_levels(retained_ngrams: pa.Table, order: int) -> list[NgramLevel]:
    """Build one language's levels. A context's backoff weight is the mass not assigned to its retained n-grams."""
    levels = []
    for length in range(1, order + 1):
        level = retained_ngrams.filter(pc.field("length") == length).sort_by("gram")
        ngrams = (
            np.frombuffer(b"".join(level["gram"].to_pylist()), "<u4")
            .reshape(-1, length)
            .T
        )
        ngram_hashes, context_hashes = _hash_ngrams_and_contexts(ngrams)
        unique_ngrams, ngram_ids = np.unique(ngram_hashes, return_inverse=True)
        unique_contexts, context_ids = np.unique(context_hashes, return_inverse=True)
        probabilities, context_mass = (
            np.bincount(ids, level["share"].to_numpy())
            for ids in (ngram_ids, context_ids)
        )
        levels.append(
            NgramLevel(
                _build_hash_array(unique_ngrams, probabilities),
                _build_hash_array(unique_contexts, 1 - context_mass),
            )
        )
    return levels


def _build_hash_array(hashes: np.ndarray, values: np.ndarray) -> HashArray:
    return HashArray(np.append(hashes, np.uint64(2**64 - 1)), np.append(values, 0))


def _hash_ngrams_and_contexts(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash each n-gram (one per column) and its context, which is every character but the last."""
    ngram_hashes = window_hashes(ngrams, len(ngrams))[0]
    return ngram_hashes, (
        window_hashes(ngrams[:-1], len(ngrams) - 1)[0]
        if len(ngrams) > 1
        else np.zeros_like(ngram_hashes)
    )


def _iter_ngram_chunks(
    texts: Iterable[tuple[int, str]], order: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Extract n-grams from ``(row index, text)`` pairs in chunks. Long texts are split into overlapping slices.

    Each chunk holds the distinct n-grams, the index of the n-gram ending at each character, and the row index and
    start offset of each slice. The overlap preserves the context across slice boundaries.
    """

    def iter_slices() -> Iterator[tuple[int, str]]:
        for row_index, text in texts:
            padded = " " * (order - 1) + text.lower()
            for start in range(0, len(padded) - order + 1, _CHARACTERS_PER_CHUNK):
                yield row_index, padded[
                    start : start + _CHARACTERS_PER_CHUNK + order - 1
                ]

    for chunk in batch_by_weight(
        iter_slices(), lambda item: len(item[1]), _CHARACTERS_PER_CHUNK
    ):
        row_indices, slices = zip(*chunk)
        codes = np.frombuffer("".join(slices).encode("utf-32-le"), "<u4")
        codes = np.where(
            codes < len(_NORMALIZATION_TABLE),
            _NORMALIZATION_TABLE[codes % len(_NORMALIZATION_TABLE)],
            codes,
        )
        ends = np.cumsum([len(text_slice) for text_slice in slices])
        is_valid_start = np.ones(len(codes), bool)
        is_valid_start[ends[:, None] - np.arange(1, order)] = False
        positions = np.flatnonzero(is_valid_start)
        ngram_ids, unique_hashes = pd.factorize(window_hashes(codes, order)[positions])
        ngram_starts = np.empty(len(unique_hashes), np.int64)
        ngram_starts[ngram_ids] = positions
        offsets = np.append(0, ends[:-1]) - (order - 1) * np.arange(len(slices))
        yield codes[ngram_starts + np.arange(order)[:, None]], ngram_ids, np.array(
            row_indices
        ), offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[dict]:
    for batch in batches:
        for (lang, is_holdout), rows in (
            batch.drop_columns("text")
            .to_pandas()
            .groupby(["lang", "aside"])
            .indices.items()
        ):
            for ngrams, ngram_ids, _, _ in _iter_ngram_chunks(
                ((row, batch["text"][row].as_py()) for row in rows), order
            ):
                size = ngrams.shape[1]
                ngram_buffer = pa.py_buffer(ngrams.T.astype("<u4").tobytes())
                yield {
                    "lang": pa.repeat(lang, size),
                    "aside": pa.repeat(bool(is_holdout), size),
                    "gram": pa.Array.from_buffers(
                        pa.binary(4 * order), size, [None, ngram_buffer]
                    ),
                    "count": np.bincount(ngram_ids),
                }


def _with_prediction(df: DataFrame, models: LanguageModels, text_col: str) -> DataFrame:
    """Add the prediction struct ``guess``, which is null if the text has no letters or there are no languages."""

    def predict(texts: pa.Array) -> pa.Array:
        valid_texts = (
            (row, text)
            for row, value in enumerate(texts)
            if any(map(str.isalpha, text := value.as_py() or ""))
        )
        bits = np.zeros((len(models.languages) or 1, len(texts)))
        char_counts = np.zeros(len(texts), np.int64)
        for ngrams, ngram_ids, row_indices, offsets in _iter_ngram_chunks(
            valid_texts if models.languages else (), models.order
        ):
            np.add.at(char_counts, row_indices, np.diff(offsets, append=len(ngram_ids)))
            for total_bits, surprisal in zip(bits, models.bits(ngrams)):
                np.add.at(
                    total_bits,
                    row_indices,
                    np.add.reduceat(surprisal[ngram_ids], offsets),
                )
        entropy = bits / np.maximum(char_counts, 1)
        # Characters are strongly correlated, so scale the evidence by only the square root of the text length.
        score = 1 / np.exp2((entropy.min(axis=0) - entropy) * np.sqrt(char_counts)).sum(
            axis=0
        )
        fields = [
            entropy.argmin(axis=0).astype(np.int32),
            entropy.min(axis=0),
            score,
            char_counts,
        ]
        names = [field.split()[0] for field in _PREDICTION_SCHEMA.split(", ")]
        return pa.StructArray.from_arrays(
            fields, names, mask=pa.array(char_counts == 0)
        )

    # Mark the UDF as nondeterministic so that Spark does not evaluate it again for a filter on its result.
    return df.withColumn(
        "guess", arrow_udf(predict, _PREDICTION_SCHEMA).asNondeterministic()(text_col)
    )


def _lookup_by_language(values: list, element_type: str) -> Column:
    return F.get(lit(values).cast(f"array<{element_type}>"), "language")


def _excess_entropy(models: LanguageModels) -> Column:
    """Return the bits per character above the predicted language's median, scaled down for short texts."""
    return (col("entropy") - _lookup_by_language(models.usual, "double")) / sqrt(
        1 + _SHORT_TEXT_LENGTH / col("characters")
    )
