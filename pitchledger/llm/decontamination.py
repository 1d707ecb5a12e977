"""Benchmark decontamination: detect benchmark items inside documents using SimHash, in pure Spark SQL.

1. Fingerprinting. The window size is the portion of an item that a match must contain, two thirds at the default
   threshold. Each item is fingerprinted at a few windows that cover it, and each document at every word offset.
2. Candidate generation. Fingerprints are split into blocks. Two fingerprints within the Hamming radius have a block
   that differs in at most ``radius // blocks`` bits, and items are indexed under all such variants of their blocks
   (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012). Every fingerprint
   within the radius is therefore found.
3. Verification. Every item-length window around a candidate is compared with the item by the weighted Jaccard
   similarity of their unhashed shingles. Running sums keep the cost linear in the item's length.

There are no false positives, and verbatim copies are always found. An edited item is missed if all of its
fingerprints fall outside the radius, which affects about 1% of matches.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations, count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from pitchledger.distributed.skew import skew_join
from pitchledger.functions.expressions import (
    with_column_once,
    named_columns,
    union_by_name,
    sum_columns,
    with_columns,
)
from pitchledger.llm.documents import (
    DOC_KEY,
    CheckpointStore,
    pack_with_key,
    bitmap_join_distinct,
    select_keyed_text,
    unpack_rows,
    bitmap_join,
)

# Entries are a few numbers each, so this is under 100 MB. A larger index is broadcast in batches of this size. The
# corpus is rescanned per batch, at that batch's window sizes only, since shuffling its fingerprints would cost far more.
MAX_BROADCAST_ENTRIES = 1_500_000

_ENTRY_BYTES = 64
_FINGERPRINT_BYTES = 8
# Window sizes in words. Odd sizes prevent ties in the per-bit majority vote. Size 0 is for single-word items.
_WINDOW_SIZES = (0, 1, 3, 5, 9, 13, 19, 27, 41, 61)
_NUM_BLOCKS = 4
# The index page that holds a key, the key's bit in the page bitmap, and the mask of all lower bits.
_BITMAP_WORD_INDEX = "shiftright(key, 6)"
_KEY_BIT_MASK = "shiftleft(1L, int(key & 63))"
_LOWER_BITS_MASK = "~shiftleft(-1L, int(key & 63))"
_WORD_CHARS = r"\\p{L}\\p{M}\\p{N}"
# Scripts without spaces: Thai and Lao, Myanmar, Khmer, Tai and Balinese, kana, Han and Yi, Javanese, and variants.
_UNSPACED_SCRIPT_CHARS = (
    r"\\x{E00}-\\x{EFF}\\x{1000}-\\x{109F}\\x{1780}-\\x{17FF}\\x{1950}-\\x{1B7F}\\x{3005}-\\x{A4CF}"
    r"\\x{A980}-\\x{A9FF}\\x{F900}-\\x{FAFF}\\x{FF66}-\\x{FF9F}\\x{20000}-\\x{3FFFF}"
)
# Listing ASCII first short-circuits the Unicode checks for most characters.
_WORD_PATTERN = f"[a-z0-9[{_WORD_CHARS}&&[^{_UNSPACED_SCRIPT_CHARS}]]]+"
_UNSPACED_CHAR_PATTERN = rf"[{_WORD_CHARS}&&[{_UNSPACED_SCRIPT_CHARS}]]\\p{{M}}*"
_WORDS_EXPR = (
    f"regexp_extract_all(lower(text), '{_WORD_PATTERN}|{_UNSPACED_CHAR_PATTERN}', 0)"
)
# Short words are so common that they would make all fingerprints similar, so each is hashed with the next word.
_FEATURES_EXPR = "transform(words, (word, i) -> xxhash64(word, IF(length(word) <= 3, get(words, i + 1), NULL)))"
# As a result, editing a word changes its own feature and, about half the time, the preceding one.
_FEATURES_PER_EDIT = 1.5
_SHINGLES_EXPR = "transform(sequence(1, size(words) - width + 1), i -> array_join(slice(words, i, width), ' '))"
# Weights are fixed-point integers so that running sums stay exact. The scale is divisible by every integer up to 16.
_WEIGHT_SCALE = 720_720 * 2**12
_SPAN_KEY = [*DOC_KEY, "item", "origin"]
_MAX_EXPRESSIONS_PER_METHOD = 24


def find_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Add a ``matches`` column listing the ``benchmark`` items (``item_id``, ``text``) found in each document.

    Each match has the ``similarity``, ``item_id`` and word offset ``start`` of the item's best window. Matches are
    sorted by descending similarity, with ties going to the smaller ``item_id`` and ``start``.

    Words are lowercased runs of letters and digits, so matching ignores case, punctuation and spacing. In scripts
    without spaces each character is a word. A shingle shared by n distinct items has weight 1 / n, which down-weights
    common templates. Null or empty texts and items match nothing; long ones are not truncated. Duplicate items count
    once, and a null ``item_id`` is reported as null.

    The same rule applies to all items; one shorter than a shingle is treated as a single shingle. A match is flagged
    as ``short``, meaning it may be coincidental, if its item has fewer than ``min_characters`` (20) characters when
    its words are joined with single spaces.

    Windows start at every word, and a document shorter than the item is a single window. If a shared shingle aligns
    the item across the start or end of the document, the overlapping part is also scored as a window.

    Other options: ``threshold`` (0.5), ``shingle_words`` (3), the Hamming ``radius`` (see
    ``estimate_hamming_radius``) and ``max_window`` (61 words). Smaller windows improve recall but produce more
    candidates to verify; with 1, every word of an item is looked up.
    """
    rows = bitmap_join(
        pack_with_key(docs), _find_matches(docs, benchmark, **options), "left"
    )
    return unpack_rows(rows, matches="coalesce(matches, array())")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop every row for which ``find_contamination`` finds a match, including ``short`` matches."""
    return unpack_rows(
        bitmap_join(
            pack_with_key(docs), _find_matches(docs, benchmark, **options), "left_anti"
        )
    )


def estimate_hamming_radius(threshold: float, shingle_words: int) -> int:
    """Return the expected Hamming distance when scattered edits reduce similarity to ``threshold`` (11 by default)."""
    edit_rate = (1 - threshold) / (1 + threshold) / shingle_words
    return int(64 * math.acos(max(1 - _FEATURES_PER_EDIT * edit_rate, 0)) / math.pi)


def with_simhash(rows: DataFrame, max_size: int) -> DataFrame:
    """Replace ``window``, an odd-length array of at most ``max_size`` hashes, with its SimHash in ``print``.

    The majority vote for all 64 bits is computed in parallel by a bitwise adder tree, one projection per layer, which
    Spark compiles to straight-line code. Shorter windows are padded with votes that cancel out.
    """
    others = [name for name in rows.columns if name != "window"]
    wire_names = (f"wire{i}" for i in count())
    top_bit = (max_size // 2).bit_length()
    votes = {
        next(wire_names): f"coalesce(get(window, {i}), {-(i % 2)}L)"
        for i in range(max_size)
    }
    rows, wires = _add_circuit_layer(rows, others, votes), defaultdict(
        list, {0: list(votes)}
    )
    # Add a constant bias so that the count carries into the top bit exactly when it reaches a majority.
    for bit in range(top_bit):
        if (2**top_bit - (max_size + 1) // 2) >> bit & 1:
            wires[bit].append("-1L")

    while any(len(wires[bit]) > 1 for bit in range(top_bit)):
        layer, next_wires = {}, defaultdict(list)
        for bit, pending in list(wires.items()):
            outputs = []
            while bit < top_bit and len(pending) > 2:
                a, b, c, *pending = pending
                outputs += [
                    (bit, f"{a} ^ {b} ^ {c}"),
                    (bit + 1, f"({a} & {b}) | ({c} & ({a} ^ {b}))"),
                ]
            if (
                bit < top_bit
                and len(wires[bit]) == 2
                and all(len(wires[lower_bit]) < 2 for lower_bit in range(bit))
            ):
                a, b, *pending = pending
                outputs.append((bit + 1, f"{a} & {b}"))
            for target_bit, sql in [*((bit, wire) for wire in pending), *outputs]:
                next_wires[target_bit].append(name := next(wire_names))
                layer[name] = sql
        rows, wires = _add_circuit_layer(rows, others, layer), next_wires
    return with_column_once(rows, "print", " | ".join(wires[top_bit])).select(
        *others, "print"
    )


def build_hamming_index(
    fingerprints: DataFrame, radius: int, blocks: int, family: str = "0"
) -> DataFrame:
    """Index each ``print`` under every block key that a query fingerprint within ``radius`` may probe.

    ``family`` is a SQL expression that evaluates to a small integer; only fingerprints in the same family can match.
    Most keys hold a single fingerprint, so one row per key would be mostly overhead. Instead, 64 consecutive keys
    share a ``page``: the ``in_use`` bitmap marks the occupied keys, and ``starts`` holds their offsets in ``indexed``.
    """
    flip_masks = [
        f"array({', '.join(f'{sum(1 << bit for bit in bits)}L' for bits in _bit_combinations(width, radius // blocks))})"
        for _, width in _block_bit_ranges(blocks)
    ]
    keys = fingerprints.selectExpr(
        "*", f"posexplode({_block_keys(blocks, family)}) AS (block, key)"
    )
    variants = keys.selectExpr(
        "*", f"explode(array({', '.join(flip_masks)})[block]) AS flip"
    )
    pages = with_columns(variants, key="key ^ flip").groupBy(
        *named_columns(page=_BITMAP_WORD_INDEX)
    )
    pages = pages.agg(
        *named_columns(
            in_use=f"bit_or({_KEY_BIT_MASK})",
            entries="sort_array(collect_set(struct(key, print)))",
        )
    )
    starts_expr = "filter(sequence(1, size(entries) + 1), at -> NOT get(entries, at - 1).key <=> get(entries, at - 2).key)"
    return pages.select(
        "page", "in_use", *named_columns(starts=starts_expr, indexed="entries.print")
    )


def hamming_join(
    fingerprints: DataFrame,
    index: DataFrame,
    radius: int,
    blocks: int,
    family: str = "0",
) -> DataFrame:
    """Join each row to every ``indexed_print`` within ``radius`` of its ``print``, once per matching block."""
    probes = fingerprints.selectExpr(
        "*", f"explode({_block_keys(blocks, family)}) AS key"
    )
    page_hits = probes.join(
        index, expr(f"{_BITMAP_WORD_INDEX} = page AND (in_use & {_KEY_BIT_MASK}) != 0")
    )
    ranked = with_columns(page_hits, earlier=f"bit_count(in_use & {_LOWER_BITS_MASK})")
    postings_expr = (
        "slice(indexed, starts[earlier], starts[earlier + 1] - starts[earlier])"
    )
    candidate_pairs = ranked.selectExpr(
        *fingerprints.columns, f"explode({postings_expr}) AS indexed_print"
    )
    return candidate_pairs.where(f"bit_count(print ^ indexed_print) <= {radius}")


class IndexShard(NamedTuple):
    """Shard number ``part`` of a family whose fingerprints are split evenly into ``parts`` shards."""

    family: int
    part: int
    parts: int


def plan_index_batches(counts: Sequence[int], radius: int) -> list[list[IndexShard]]:
    """Pack families, given their fingerprint ``counts``, into one or more batches whose index fits in a broadcast.

    A family's key space is finite. Once it is saturated, another fingerprint adds only its own bytes under each of its
    keys, so a large family is split into as few shards as possible.
    """
    max_keys = sum(2**width for _, width in _block_bit_ranges(_NUM_BLOCKS))
    num_variants = sum(
        len(_bit_combinations(width, radius // _NUM_BLOCKS))
        for _, width in _block_bit_ranges(_NUM_BLOCKS)
    )

    def estimate_entries(size: float) -> float:
        return (
            size
            + min(size * num_variants, max_keys)
            + size * num_variants * _FINGERPRINT_BYTES / _ENTRY_BYTES
        )

    batches, batch_entries = [], math.inf
    for family, family_size in enumerate(counts):
        num_shards = next(
            n
            for n in count(1)
            if n >= family_size
            or estimate_entries(family_size / n) <= MAX_BROADCAST_ENTRIES
        )
        for shard_id in range(num_shards):
            if (
                batch_entries + estimate_entries(family_size / num_shards)
                > MAX_BROADCAST_ENTRIES
            ):
                batches.append([])
                batch_entries = 0
            batches[-1].append(IndexShard(family, shard_id, num_shards))
            batch_entries += estimate_entries(family_size / num_shards)
    return batches


def _add_circuit_layer(
    rows: DataFrame, others: list[str], wires: dict[str, str]
) -> DataFrame:
    """Project one adder layer. The JIT skips long methods, so wide layers add a generator to split the generated code."""
    rows = rows.select(*others, *named_columns(**wires))
    return (
        with_column_once(rows, "method", "0").drop("method")
        if len(wires) > _MAX_EXPRESSIONS_PER_METHOD
        else rows
    )


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    threshold: float = 0.5,
    shingle_words: int = 3,
    radius: int | None = None,
    max_window: int = _WINDOW_SIZES[-1],
    min_characters: int = 20,
) -> DataFrame:
    """Return the document key and ``matches`` for each contaminated document."""
    if not (
        0 < threshold <= 1
        and min(shingle_words, max_window) >= 1
        and (radius or 0) >= 0
    ):
        raise ValueError(
            "need a threshold above 0 and up to 1, positive sizes, and a radius of at least 0"
        )
    radius = (
        estimate_hamming_radius(threshold, shingle_words) if radius is None else radius
    )
    with CheckpointStore(docs.sparkSession, "benchmark") as checkpoints:
        tokenized = benchmark.selectExpr("item_id", f"{_WORDS_EXPR} AS words").where(
            "size(words) > 0"
        )
        is_short = f"length(array_join(words, ' ')) < {min_characters}"
        tokenized = with_columns(tokenized, item="xxhash64(words)", short=is_short)
        items = tokenized.selectExpr(
            "item", "words", "size(words) AS length"
        ).distinct()
        weights, metrics = checkpoints.keep_and_measure(
            _compute_shingle_weights(items, shingle_words),
            bytes=f"sum({2 * _ENTRY_BYTES} + octet_length(shingle) + 4 * size(offsets))",
        )
        items = items.join(
            weights.groupBy("item").agg(*named_columns(total="sum(weight)")), "item"
        )
        candidates = checkpoints.keep(
            _find_candidate_spans(
                docs, items, threshold, radius, max_window, checkpoints
            )
        )

        if (metrics["bytes"] or 0) <= MAX_BROADCAST_ENTRIES * _ENTRY_BYTES:
            weights = broadcast(weights)
        verified = _verify_candidates(docs, candidates, weights, shingle_words).where(
            f"similarity >= {threshold}D"
        )
        best_windows = verified.groupBy(*DOC_KEY, "item").agg(
            *named_columns(best="min(struct(-similarity AS rank, start))")
        )
        item_matches = skew_join(
            best_windows,
            tokenized.select("item", "item_id", "short").distinct(),
            ["item"],
        )
        sorted_expr = (
            "array_sort(collect_list(struct(best.rank, item_id, best.start, short)))"
        )
        match_expr = "struct(-m.rank AS similarity, m.item_id AS item_id, m.start AS start, m.short AS short)"
        matches = item_matches.groupBy(*DOC_KEY).agg(
            *named_columns(matches=f"transform({sorted_expr}, m -> {match_expr})")
        )
        return CheckpointStore(docs.sparkSession, "matches").keep(matches)


def _compute_shingle_weights(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item's distinct shingles with their ``weight`` and their ``offsets`` within the item."""
    shingles = (
        _explode_shingles(items, shingle_words)
        .groupBy("item", "shingle")
        .agg(*named_columns(offsets="collect_list(offset)"))
    )
    weights = shingles.groupBy("shingle").agg(
        *named_columns(weight=f"greatest({_WEIGHT_SCALE} DIV count(*), 1)")
    )
    return skew_join(shingles, weights, ["shingle"])


def _find_candidate_spans(
    docs: DataFrame,
    items: DataFrame,
    threshold: float,
    radius: int,
    max_window: int,
    checkpoints: CheckpointStore,
) -> DataFrame:
    """Return each document's candidate spans as ``stretches``. A span covers ``length`` windows starting at ``origin``."""
    # Size windows by the item's total weight so that its unique content decides, not a shared template. The last word
    # is excluded because its feature may depend on the word that follows.
    required_words = f"ceil({2 * threshold / (1 + threshold)}D * least(length - 1, total / {_WEIGHT_SCALE} + 1))"
    size_expr = f"array_max(filter(array{_WINDOW_SIZES}, size -> size <= least({required_words}, {max_window})))"
    items, metrics = checkpoints.keep_and_measure(
        with_columns(items, size=size_expr), sizes="collect_set(size)"
    )
    sizes = sorted(metrics["sizes"]) or [1]
    sizes_array = f"array({', '.join(map(str, sizes))})"
    max_size = max(sizes[-1], 1)

    item_positions = "array_append(sequence(0, length - 1 - size, greatest(int(size / 2), 1)), length - 1 - size)"
    items = with_columns(
        items,
        features=_FEATURES_EXPR,
        family=f"array_position({sizes_array}, size) - 1",
    )
    fingerprints = _compute_fingerprints(
        items, item_positions, max_size, "item", "length", "total"
    ).distinct()
    family_counts = f"array({', '.join(f'count_if(family = {family})' for family in range(len(sizes)))})"
    fingerprints, metrics = checkpoints.keep_and_measure(
        _drop_template_fingerprints(fingerprints, threshold), counts=family_counts
    )

    tokenized = with_columns(
        select_keyed_text(docs).selectExpr(*DOC_KEY, f"{_WORDS_EXPR} AS words"),
        features=_FEATURES_EXPR,
    )
    docs_by_size = tokenized.selectExpr(
        "*", f"posexplode({sizes_array}) AS (family, size)"
    ).where("greatest(size, 1) <= size(features)")
    doc_positions = "sequence(0, size(features) - greatest(size, 1))"
    spans = []
    origins_expr = "explode(array(position - position % length - length, position - position % length)) AS origin"
    for batch in plan_index_batches(metrics["counts"], radius):
        shard_filters = (
            f"family = {family} AND pmod(xxhash64(item, print), {parts}) = {part}"
            for family, part, parts in batch
        )
        batch_fingerprints = fingerprints.where(" OR ".join(shard_filters))
        windows = _compute_fingerprints(
            docs_by_size.where(col("family").isin([s.family for s in batch])),
            doc_positions,
            max_size,
            *DOC_KEY,
        )
        index = broadcast(
            build_hamming_index(batch_fingerprints, radius, _NUM_BLOCKS, "family")
        )
        item_lookup = broadcast(
            batch_fingerprints.withColumnRenamed("print", "indexed_print")
        )
        hits = hamming_join(windows, index, radius, _NUM_BLOCKS, "family").join(
            item_lookup, ["family", "indexed_print"]
        )
        spans.append(
            checkpoints.keep(
                hits.selectExpr(
                    *DOC_KEY, "item", "length", "total", origins_expr
                ).distinct()
            )
        )
    return (
        union_by_name(spans)
        .groupBy(*DOC_KEY)
        .agg(
            *named_columns(stretches="collect_set(struct(item, origin, length, total))")
        )
    )


def _compute_fingerprints(
    rows: DataFrame, positions: str, max_size: int, *columns: str
) -> DataFrame:
    """Compute the SimHash ``print`` of the ``size`` features at each ``position``. Size 0 hashes a single word alone."""
    exploded = rows.selectExpr("*", f"explode({positions}) AS position")
    window_expr = "IF(size = 0, array(xxhash64(words[position])), slice(features, position + 1, size)) AS window"
    return with_simhash(
        exploded.selectExpr(*columns, "family", "position", window_expr), max_size
    )


def _drop_template_fingerprints(fingerprints: DataFrame, threshold: float) -> DataFrame:
    """Drop fingerprints of shared templates, which are weak evidence but yield a candidate for every item using them.

    A fingerprint shared by n items has weight 1 / n. Shared fingerprints are dropped in ascending weight order, as
    long as their cumulative share of the item's weight is at most half of ``threshold``.
    """
    join_keys = ["family", "print"]
    weighted = skew_join(
        fingerprints,
        fingerprints.groupBy(*join_keys).agg(
            *named_columns(weight="1 / count(DISTINCT item)")
        ),
        join_keys,
    )
    cumulative_share = "sum(weight) OVER (PARTITION BY item ORDER BY weight, position) / sum(weight) OVER (PARTITION BY item)"
    distinctive = with_columns(weighted, up_to=cumulative_share).where(
        f"weight = 1 OR up_to > {threshold / 2}D"
    )
    return distinctive.select(*join_keys, "item", "length", "total").distinct()


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, weights: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the ``start`` and exact ``similarity`` of each candidate window. Shingles not in the item have weight 1."""
    candidate_docs = with_column_once(
        bitmap_join_distinct(
            pack_with_key(docs).select(*DOC_KEY, "row.text"), candidates
        ),
        "words",
        _WORDS_EXPR,
    )
    span_expr = "struct(s, slice(words, greatest(s.origin, 0) + 1, 2 * s.length), greatest(size(words) - s.length, 0))"
    spans = candidate_docs.selectExpr(
        *DOC_KEY,
        f"inline(transform(stretches, s -> {span_expr})) AS (s, words, last_start)",
    )
    shingles = _explode_shingles(spans.select("*", "s.*"), shingle_words).join(
        weights, ["item", "shingle"], "left"
    )

    # A shingle counts only in windows where it is the first occurrence: those starting from ``first`` through ``place``.
    span_partition = f"PARTITION BY {', '.join(_SPAN_KEY)}"
    position_expr = "greatest(origin, 0) + offset"
    first_start_expr = f"greatest(lag({position_expr}) OVER ({span_partition}, shingle ORDER BY offset) + 1, {position_expr} + width - length)"
    weight_exprs = {
        "known": "coalesce(weight, 0)",
        "other": f"nvl2(weight, 0, {_WEIGHT_SCALE})",
    }
    shingles = with_columns(
        shingles.repartition(*_SPAN_KEY),
        place=position_expr,
        first=first_start_expr,
        **weight_exprs,
    )
    delta_columns = ["known_in", "other_in", "known_out", "other_out"]
    event_type = f"struct<at int, {', '.join(f'{name} long' for name in delta_columns)}, placed boolean>"
    delta_events = ("first, known, other, 0, 0", "place, 0, 0, known, other")
    delta_events = f"array({', '.join(f'CAST(struct({event}, false) AS {event_type})' for event in delta_events)})"
    out_of_bounds_offsets = "filter(coalesce(offsets, array()), o -> place - o NOT BETWEEN 0 AND last_start)"
    alignment_events = f"transform({out_of_bounds_offsets}, o -> CAST(struct(place - o, 0, 0, 0, 0, true) AS {event_type}))"
    events = shingles.selectExpr(
        *_SPAN_KEY,
        "length",
        "total",
        "last_start",
        f"inline(concat({delta_events}, {alignment_events}))",
    )
    events = events.groupBy(*_SPAN_KEY, "length", "total", "last_start", "at")
    events = events.agg(
        *sum_columns(*delta_columns), *named_columns(placed="any(placed)")
    )

    running_sums = {
        name: f"sum({name}_in - {name}_out) OVER ({span_partition} ORDER BY at) + {name}_out"
        for name in weight_exprs
    }
    windows = with_columns(events, **running_sums).where(
        "at - origin BETWEEN 0 AND length - 1"
    )
    windows = windows.where("placed OR at BETWEEN 0 AND last_start")
    return with_columns(
        windows, start="greatest(at, 0)", similarity="known / (total + other)"
    )


def _explode_shingles(rows: DataFrame, shingle_words: int) -> DataFrame:
    """Explode ``words`` into one row per ``shingle`` and ``offset``, capping the shingle width at the item's ``length``."""
    eligible = with_columns(rows, width=f"least(length, {shingle_words})").where(
        "size(words) >= width"
    )
    return eligible.selectExpr(
        "*", f"posexplode({_SHINGLES_EXPR}) AS (offset, shingle)"
    ).drop("words")


def _block_bit_ranges(blocks: int) -> list[tuple[int, int]]:
    """Return the lowest bit and the width of each block."""
    boundaries = [64 * i // blocks for i in range(blocks + 1)]
    return [(low, high - low) for low, high in zip(boundaries, boundaries[1:])]


def _block_keys(blocks: int, family: str) -> str:
    """Return a SQL array with one key per block of ``print``, with the family and block index in the high bits."""
    max_block_bits = -(-64 // blocks)
    keys = (
        f"(shiftrightunsigned(print, {low}) & {2**width - 1}L) | shiftleft({family} * {blocks}L + {block_idx}, {max_block_bits})"
        for block_idx, (low, width) in enumerate(_block_bit_ranges(blocks))
    )
    return f"array({', '.join(keys)})"


def _bit_combinations(width: int, max_bits: int) -> list[tuple[int, ...]]:
    return [
        bits
        for size in range(max_bits + 1)
        for bits in combinations(range(width), size)
    ]
