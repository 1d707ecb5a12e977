"""Collocation mining: find phrases whose words co-occur far more often than chance, using relational joins.

Frequent phrases are mined level by level, as in Houtsma and Swami, "Set-Oriented Mining for Association Rules in
Relational Databases" (1995). Occurrences of the frequent phrases of one length are materialized as a table sorted by
text segment (the ``piece`` column) and position. To produce the next length:

1. sort-merge join the table with itself on segment and adjacent position, extending each phrase by one word;
2. group and count the candidate phrases;
3. semi-join the candidates with the frequent groups to get the next table, where each phrase is an integer ID.

All tables are bucketed by text, so the merge joins need no shuffle. Phrases get unique IDs rather than hashes, so
counts are exact. Tokenization uses Arrow, which is several times faster than a regex. Everything else is Spark SQL.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from pitchledger.distributed.batches import map_batches, batch_by_weight
from pitchledger.distributed.sizing import spread
from pitchledger.distributed.skew import (
    top_n_per_key,
    join_broadcasting_hot_keys,
    skew_join,
)
from pitchledger.functions.expressions import (
    named_columns,
    union_by_name,
    sum_columns,
    with_columns,
)
from pitchledger.llm.documents import CheckpointStore
from pitchledger.session import with_settings
from pitchledger.sources.buckets import COLOCATED_JOIN_CONF, MAX_BUCKETS, BucketSpec

# Broadcast threshold for the frequent groups. Above this measured size, only the hot keys are broadcast and the
# remaining occurrences are shuffled.
MAX_BROADCAST_BYTES = 64 * 2**20

_ROW_BYTES = 128
_MAX_WORDS_PER_BUCKET = 2_000_000
_BYTES_PER_CHUNK = 8 * 2**20
# Translation table for UTF-8 bytes: lowercases A-Z, maps tabs to spaces and segment delimiters to line feeds.
_NORMALIZATION_TABLE = bytes.maketrans(b"\t.,;:!?\v\f\r", b" " + 9 * b"\n").lower()
_POSITION_COLUMNS = ["text_no", "piece", "position"]
# A phrase is keyed by the IDs of its overlapping prefix and suffix, each one word shorter.
_PAIR_COLUMNS = ["prefix", "suffix"]
_UNIQUE_ID_EXPR = "monotonically_increasing_id()"


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    top: int = 2_000,
    absorb_percent: int = 100,
) -> DataFrame:
    """Return the ``top`` phrases per ``lang`` that have 2 to ``max_words`` words and occur at least ``min_count`` times.

    Texts are split into segments on ``.,;:!?`` and line breaks, then into words on spaces and tabs. Only A-Z are
    lowercased. Phrases may overlap but never span segments. See ``rank_phrases`` for the output columns.

    A null ``lang`` is treated as ``und`` and a null text as empty. Long texts are not truncated, and duplicate rows
    are each counted. Other columns, including IDs, are ignored. The result is empty if the input is empty or has no
    frequent phrases.
    """
    if min(min_count, top) < 1 or max_words < 2:
        raise ValueError("min_count and top must be positive, and max_words at least 2")
    spark = docs.sparkSession
    # Push down the top-N limit so each task prunes its phrases before a language is shuffled to one task for ranking.
    settings = COLOCATED_JOIN_CONF | {
        "spark.sql.optimizer.windowGroupLimitThreshold": str(top)
    }
    with CheckpointStore(spark, "occurrences") as checkpoints, with_settings(
        spark, settings
    ):
        phrases = find_frequent_phrases(docs, min_count, max_words, checkpoints)
        return CheckpointStore(spark, "collocations").keep(
            rank_phrases(phrases, top, absorb_percent)
        )


def find_frequent_phrases(
    docs: DataFrame, min_count: int, max_words: int, checkpoints: CheckpointStore
) -> DataFrame:
    """Return every ``phrase``, including single words, whose count ``a`` is at least ``min_count``.

    ``n`` is the total word count of the phrase's language. ``heads`` and ``tails`` hold the counts of the left and
    right parts at each split point. ``id`` is unique among phrases of the same ``length``, and ``prefix`` and
    ``suffix`` are the IDs of the two subphrases that are one word shorter.
    """
    # IDs are nondeterministic, so rows are checkpointed right after assignment to keep them stable across task retries.
    corpus = spread(
        docs.select(
            *named_columns(lang="coalesce(string(lang), 'und')", data="binary(text)")
        ),
        sized_by=docs,
    )
    corpus = checkpoints.keep(
        with_columns(corpus.where("data IS NOT NULL"), text_no=_UNIQUE_ID_EXPR)
    )
    partial_counts = map_batches(
        corpus, _count_words, "lang string, phrase string, a long"
    ).groupBy("lang", "phrase")
    vocabulary, metrics = checkpoints.keep_and_measure(
        partial_counts.agg(*sum_columns("a")), words="coalesce(sum(a), 0)"
    )
    num_buckets = max(
        math.ceil(metrics["words"] / _MAX_WORDS_PER_BUCKET),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    buckets = BucketSpec(min(num_buckets, MAX_BUCKETS), _POSITION_COLUMNS)

    row_size_expr = f"{_ROW_BYTES} + octet_length(lang) + octet_length(phrase)"
    words = with_columns(
        vocabulary.where(f"a >= {min_count:d}"), id=_UNIQUE_ID_EXPR, bytes=row_size_expr
    )
    frequent = _FrequentGroups(words, ["lang", "phrase"], checkpoints)
    words = skew_join(
        frequent.rows.drop("bytes"),
        vocabulary.groupBy("lang").agg(*named_columns(n="sum(a)")),
        ["lang"],
    )
    empty_array = "CAST(array() AS array<bigint>)"
    levels = [
        checkpoints.keep(
            with_columns(words, length="1", heads=empty_array, tails=empty_array)
        )
    ]

    token_schema = "text_no long, piece int, position int, lang string, phrase string"
    candidates = map_batches(
        buckets.arrange(corpus).sortWithinPartitions("text_no"), _tokenize, token_schema
    )
    for _ in range(max_words - 1):
        candidates = _extend_occurrences(
            frequent.occurrences(candidates, buckets), buckets, checkpoints
        )
        groups = (
            candidates.groupBy(*_PAIR_COLUMNS)
            .agg(*named_columns(a="count(*)"))
            .where(f"a >= {min_count:d}")
        )
        frequent = _FrequentGroups(
            with_columns(groups, id=_UNIQUE_ID_EXPR, bytes=str(_ROW_BYTES)),
            _PAIR_COLUMNS,
            checkpoints,
        )
        levels.append(
            checkpoints.keep(_build_phrases(frequent.rows.drop("bytes"), levels[-1]))
        )
        if not frequent.total:
            break
    return union_by_name(levels)


def rank_phrases(phrases: DataFrame, top: int, absorb_percent: int) -> DataFrame:
    """Score the output of ``find_frequent_phrases`` and return the ``top`` phrases per language.

    The output columns are ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A split into parts that occur l and r times scores floor(1000 * a * n / (l * r)), computed exactly at any scale.
    Each phrase takes its lowest-scoring split, or the first one on a tie. A phrase is dropped if a longer phrase
    containing it accounts for at least ``absorb_percent`` percent of its occurrences. Ranks start at 1; ties are
    broken by higher ``a``, then by UTF-8 byte order.
    """
    # A phrase is never more frequent than its subphrases, so it is enough to check superphrases one word longer.
    subphrases = phrases.where("length > 2").selectExpr(
        "length - 1 AS length", "explode(array(prefix, suffix)) AS id", "a"
    )
    superphrase_counts = subphrases.groupBy("length", "id").agg(
        *named_columns(inside="max(a)")
    )
    retained = phrases.where("length > 1").join(
        superphrase_counts, ["length", "id"], "left"
    )
    retained = retained.where(
        f"inside IS NULL OR 100 * inside < {absorb_percent:d} * a"
    )

    score_expr = (
        "(CAST(a AS decimal(19)) * n * 1000) DIV (CAST(l AS decimal(19)) * tails[k])"
    )
    min_split_expr = f"array_min(transform(heads, (l, k) -> struct({score_expr} AS score, k, l AS l, tails[k] AS r)))"
    scored = retained.select(
        "lang", "phrase", "a", "n", *named_columns(cut=min_split_expr)
    ).select("*", "cut.*")
    ranked = top_n_per_key(scored, ["lang"], ["score DESC", "a DESC", "phrase"], top)
    return ranked.selectExpr(
        "lang", "bigint(place) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


class _FrequentGroups:
    """Checkpointed frequent groups, unique on ``keys``, with an ``id``, a count ``a`` and a broadcast size ``bytes``."""

    def __init__(
        self, groups: DataFrame, keys: list[str], checkpoints: CheckpointStore
    ):
        self.rows, metrics = checkpoints.keep_and_measure(
            groups.select(*keys, "id", "a", "bytes"),
            total="coalesce(sum(a), 0)",
            bytes="coalesce(sum(bytes), 0)",
        )
        self.total = metrics["total"]
        self._bytes = metrics["bytes"]
        self._keys = keys

    def occurrences(self, candidates: DataFrame, buckets: BucketSpec) -> DataFrame:
        """Return the candidates that match a group, with its ``id``. Input and output are partitioned by ``buckets``."""
        if self._bytes <= MAX_BROADCAST_BYTES:
            return candidates.join(broadcast(self.rows), self._keys).select(
                *_POSITION_COLUMNS, "id"
            )
        # A key is hot if its share of occurrences exceeds its share of the broadcast budget, so all hot keys fit in it.
        is_hot = f"a / {self.total}D > bytes / {MAX_BROADCAST_BYTES}D"
        return buckets.arrange(
            join_broadcasting_hot_keys(
                candidates, self.rows, self._keys, is_hot
            ).select(*_POSITION_COLUMNS, "id")
        )


def _iter_normalized_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield size-bounded chunks of rows with their normalized texts: spaces delimit words, line feeds segments."""
    for batch in batches:
        normalized = enumerate(
            data.as_py().translate(_NORMALIZATION_TABLE) for data in batch["data"]
        )
        for chunk in batch_by_weight(
            normalized, lambda entry: len(entry[1]), _BYTES_PER_CHUNK
        ):
            yield batch.slice(chunk[0][0], len(chunk)), pa.array(
                [data for _, data in chunk], pa.binary()
            ).view(pa.string())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for rows, texts in _iter_normalized_chunks(batches):
        for lang in rows["lang"].unique():
            word_counts = (
                pc.ascii_split_whitespace(texts.filter(pc.equal(rows["lang"], lang)))
                .flatten()
                .value_counts()
            )
            words, counts = word_counts.filter(
                pc.not_equal(word_counts.field("values"), "")
            ).flatten()
            yield {"lang": pa.repeat(lang, len(words)), "phrase": words, "a": counts}


def _tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Emit one row per word in input order, with its position columns, ``lang`` and the word as ``phrase``."""

    def get_positions_within_parent(parent_indices: np.ndarray) -> np.ndarray:
        sizes = np.bincount(parent_indices)
        return np.arange(len(parent_indices)) - np.repeat(
            np.cumsum(sizes) - sizes, sizes
        )

    for rows, texts in _iter_normalized_chunks(batches):
        segments = pc.split_pattern(texts, "\n")
        words = pc.split_pattern(segments.flatten(), " ")
        is_word = pc.greater(pc.binary_length(words.flatten()), 0)
        text_idx, segment_idx = (
            segments.value_parent_indices().to_numpy(),
            words.value_parent_indices().filter(is_word).to_numpy(),
        )
        yield {
            name: rows[name].take(text_idx[segment_idx]) for name in ("text_no", "lang")
        } | {
            "piece": get_positions_within_parent(text_idx)[segment_idx],
            "position": get_positions_within_parent(segment_idx),
            "phrase": words.flatten().filter(is_word),
        }


def _extend_occurrences(
    occurrences: DataFrame, buckets: BucketSpec, checkpoints: CheckpointStore
) -> DataFrame:
    """Checkpoint the occurrences and self-join them, pairing each ``prefix`` with the ``suffix`` at the next position."""
    occurrences = with_columns(occurrences, following="position + 1")
    read_args = (
        occurrences.sparkSession,
        occurrences.schema,
        checkpoints.write_buckets(occurrences, buckets),
    )
    # Files sorted by ``position`` are also sorted by ``following``. Declaring that lets the merge join skip its sort.
    join_keys = ["text_no", "piece", "following"]
    prefixes = (
        BucketSpec(buckets.count, join_keys)
        .read(*read_args)
        .withColumnRenamed("id", "prefix")
    )
    suffixes = buckets.read(*read_args).selectExpr(
        "text_no", "piece", "position AS following", "id AS suffix"
    )
    return prefixes.join(suffixes.hint("merge"), join_keys)


def _build_phrases(groups: DataFrame, previous_level: DataFrame) -> DataFrame:
    """Build the phrase text and split counts of each frequent group from its prefix and suffix in the previous level."""
    prefixes, suffixes = (
        previous_level.selectExpr(f"id AS {side}", f"struct(*) AS {side}_phrase")
        for side in _PAIR_COLUMNS
    )
    return (
        groups.join(prefixes, "prefix")
        .join(suffixes, "suffix")
        .select(
            *groups.columns,
            "prefix_phrase.lang",
            "prefix_phrase.n",
            *named_columns(
                length="prefix_phrase.length + 1",
                phrase="concat(prefix_phrase.phrase, ' ', substring_index(suffix_phrase.phrase, ' ', -1))",
                heads="array_append(prefix_phrase.heads, prefix_phrase.a)",
                tails="array_prepend(suffix_phrase.tails, suffix_phrase.a)",
            ),
        )
    )
