"""Near-duplicate clustering via a Jaccard self-join on word shingles, using the Chosen Path algorithm.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018).

1. Documents with identical shingles are deduplicated to one set, and each set is reduced to a MinHash signature.
2. Each repetition starts with all sets in one bucket. A bucket picks random signature positions and partitions its
   sets into child buckets by their values there, so similar sets tend to stay together. This recurses until a bucket
   is small, or too dense with similar sets for splitting to help. Repetitions are added until the target recall is
   met at the depth reached.
3. Small buckets are compared pairwise on 2-bit MinHash sketches to produce candidate groups.
4. Candidates are verified on their full shingle sets (see ``jaccard_links``), and the connected components of the
   matching pairs form the clusters.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from pitchledger.distributed.batches import map_batches, map_group_batches
from pitchledger.distributed.components import connected_components, union_edges
from pitchledger.distributed.skew import skew_join
from pitchledger.functions.expressions import named_columns, union_by_name, with_columns
from pitchledger.llm.documents import (
    DOC_KEY,
    NULL_DOC_ID,
    CheckpointStore,
    pack_with_key,
    bitmap_join_distinct,
    select_keyed_text,
    unpack_rows,
    bitmap_join,
)
from pitchledger.llm.jaccard_links import CandidateVerifier, shingle_set

_NUM_MINHASHES = 128
# The sketch filter also accepts pairs up to this many standard deviations below the similarity threshold.
_SKETCH_SLACK = 4.5
# The initial number of repetitions is sized for this depth, which most corpora do not exceed.
_EXPECTED_DEPTH = 9
# Few buckets are still large after the first split. Those are split this many levels deeper before being recounted.
_LEVELS_PER_SHUFFLE = 4
_SHINGLES_PER_CHUNK = 2_048


def cluster_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Add each document's match count (``n_links``) and cluster ID (``class_id``).

    Two documents match if the Jaccard similarity of their shingle sets is at least the threshold. A cluster is a
    connected component of matches, identified by its smallest document ID. Shingles are n-grams of lowercased words
    split on ASCII whitespace; a text shorter than n words forms a single shingle, and long texts are not truncated.
    Null texts and texts without words have no matches. Exact duplicates and repeated rows match each other, and each
    counts separately toward its neighbours' match counts. There are no false positives.

    Options: ``threshold`` (0.8), ``shingle_words`` (5), ``recall`` (0.999, the probability of finding a pair exactly
    at the threshold) and ``seed``. ``bucket_sets`` and ``block_sets`` (1,000 each) control the work per task.
    """
    joined = bitmap_join(
        pack_with_key(docs),
        _find_linked_documents(docs, classes_only=False, **options),
        "left",
    )
    cluster_id_expr = f"coalesce(nullif(first.doc, {NULL_DOC_ID}), bigint(row.doc_id))"
    return unpack_rows(joined, class_id=cluster_id_expr, n_links="coalesce(n_links, 0)")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest ID in each ``cluster_near_duplicates`` cluster, and deduplicate repeated rows."""
    matched = _find_linked_documents(docs, classes_only=True, **options)
    representatives = bitmap_join_distinct(
        pack_with_key(docs), matched.where("first = struct(doc, mark)")
    )
    return unpack_rows(
        bitmap_join(pack_with_key(docs), matched, "left_anti")
        .select("row")
        .union(representatives.select("row"))
    )


def required_repetitions(threshold: float, recall: float, depth: int) -> int:
    """Return the repetitions needed for a pair at the threshold to share a bucket at ``depth`` with probability ``recall``.

    The buckets containing both sets form a branching process. Its survival probability is averaged over the number
    of matching MinHash values.
    """
    match_counts = np.arange(_NUM_MINHASHES + 1)
    pmf = np.array(
        [
            math.comb(_NUM_MINHASHES, n)
            * threshold**n
            * (1 - threshold) ** (_NUM_MINHASHES - n)
            for n in match_counts.tolist()
        ]
    )
    num_children, extra_child_prob = divmod(1 / threshold, 1)
    miss_prob = np.zeros(len(match_counts))
    for _ in range(depth):
        child_miss_prob = 1 - match_counts / _NUM_MINHASHES * (1 - miss_prob)
        miss_prob = child_miss_prob**num_children * (
            1 - extra_child_prob + extra_child_prob * child_miss_prob
        )
    return next(
        repetitions
        for repetitions in count(1)
        if pmf @ miss_prob**repetitions <= 1 - recall
    )


def _find_linked_documents(
    docs: DataFrame,
    *,
    classes_only: bool,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
    seed: int = 0,
    bucket_sets: int = 1_000,
    block_sets: int = 1_000,
) -> DataFrame:
    """Return the key of each document with matches, its ``n_links`` and the smallest key in its cluster (``first``)."""
    if not (0.2 <= threshold <= 1 and 0 < recall <= 0.9999 and shingle_words > 0):
        raise ValueError(
            "need a threshold from 0.2 to 1, a recall up to 0.9999 and at least one word per shingle"
        )
    with CheckpointStore(docs.sparkSession, "jaccard") as checkpoints:
        sketch_fn = partial(_compute_sketches, shingle_words=shingle_words, seed=seed)
        schema = "doc long, mark long, set_id long, size int, tokens array<int>, bits array<long>"
        sketches = checkpoints.keep(
            map_batches(select_keyed_text(docs), sketch_fn, schema)
        )
        nonempty_docs = sketches.where("size > 0")
        sketch_aggs = {
            name: f"any_value({name})" for name in ("size", "tokens", "bits")
        }
        sets = nonempty_docs.groupBy("set_id").agg(
            *named_columns(
                **sketch_aggs, copies="count(*)", first="min(struct(doc, mark))"
            )
        )
        sets = checkpoints.keep(sets)
        signatures, sets = sets.select("set_id", "tokens", "bits"), sets.drop(
            "tokens", "bits"
        )

        buckets, repetitions, depth = [], 0, _EXPECTED_DEPTH
        while repetitions < (
            required := required_repetitions(threshold, recall, depth)
        ):
            root_exprs = [
                f"xxhash64({seed}, {repetition})"
                for repetition in range(repetitions, required)
            ]
            new_buckets, depth_reached = _build_chosen_path_buckets(
                signatures, root_exprs, threshold, bucket_sets, checkpoints
            )
            buckets, repetitions, depth = (
                [*buckets, new_buckets],
                required,
                max(depth, depth_reached),
            )

        groups = checkpoints.keep(
            _find_candidate_groups(union_by_name(buckets), threshold)
        )
        edges = CandidateVerifier(
            threshold, shingle_words, block_sets, classes_only
        ).links(docs, groups, sets, checkpoints)
        clusters = _assign_clusters(nonempty_docs, sets, edges, checkpoints)
        if classes_only:
            # A text without words has no matches, but duplicates of its row still form a cluster.
            empty_duplicates = (
                sketches.where("size = 0")
                .groupBy(*DOC_KEY)
                .agg(*named_columns(n_links="count(*) - 1"))
                .where("n_links > 0")
            )
            clusters = clusters.unionByName(
                with_columns(empty_duplicates, first="struct(doc, mark)")
            )
        return CheckpointStore(docs.sparkSession, "classes").keep(clusters)


def _build_chosen_path_buckets(
    signatures: DataFrame,
    root_exprs: list[str],
    threshold: float,
    bucket_sets: int,
    checkpoints: CheckpointStore,
) -> tuple[DataFrame, int]:
    """Run one repetition per root and return the members of all non-singleton leaf buckets and the maximum depth."""
    # With a mean branching factor of 1 / threshold, a pair at the threshold shares one bucket per level in expectation.
    num_children_expr = f"int({1 / threshold}D + pmod(xxhash64(path), 4096) / 4096)"
    child_path_expr = f"xxhash64(path, child, tokens[int(pmod(xxhash64(path, child), {_NUM_MINHASHES}))])"
    # Estimate a bucket's mean pairwise similarity from how strongly its sets agree on each sketch bit.
    bit_agreement_expr = " + ".join(
        f"pow(2 * sum(bit_get(bits[0], {bit})) / count(*) - 1, 2)" for bit in range(64)
    )

    split_expr = f"flatten(transform(paths, path -> transform(sequence(1, {num_children_expr}), child -> {child_path_expr})))"
    frontier = with_columns(signatures, paths=f"array({', '.join(root_exprs)})")
    depth = 0
    levels = []
    while True:
        for _ in range(_LEVELS_PER_SHUFFLE if levels else 1):
            frontier = with_columns(frontier, paths=split_expr)
            depth = depth + 1
        exploded = frontier.selectExpr("set_id", "bits", "explode_outer(paths) AS path")
        is_dense_expr = (
            f"({bit_agreement_expr}) / 64 >= {0.6 * threshold}D" if levels else "false"
        )
        state_expr = f"CASE WHEN count(*) <= {bucket_sets} THEN 'small' WHEN {is_dense_expr} THEN 'dense' ELSE 'open' END"
        bucket_stats = exploded.groupBy("path").agg(
            *named_columns(sets="count(*)", leader="min(set_id)", state=state_expr)
        )
        bucketed = skew_join(
            exploded, bucket_stats.where("sets > 1").drop("sets"), ["path"]
        )
        bucketed, metrics = checkpoints.keep_and_measure(
            bucketed, open="any(state = 'open')"
        )
        levels.append(bucketed)
        if not metrics["open"]:
            return union_by_name(levels).where("state != 'open'"), depth
        open_paths = (
            bucketed.where("state = 'open'")
            .groupBy("set_id")
            .agg(*named_columns(paths="collect_list(path)"))
        )
        frontier = signatures.join(open_paths, "set_id")


def _find_candidate_groups(buckets: DataFrame, threshold: float) -> DataFrame:
    """Return one row per candidate ``group`` and ``set_id``, with the group's smallest set ID as ``leader``."""
    mismatch_prob = 0.75 * (1 - threshold)
    radius = _NUM_MINHASHES * mismatch_prob + _SKETCH_SLACK * math.sqrt(
        _NUM_MINHASHES * mismatch_prob * (1 - mismatch_prob)
    )
    small_buckets = buckets.where("state = 'small'").select("path", "set_id", "bits")
    schema = "group long, leader long, set_id long"
    filtered = map_group_batches(
        small_buckets,
        "path",
        partial(_group_by_sketch_distance, radius=radius),
        schema,
        lot_rows=20_000,
    )
    return filtered.union(
        buckets.where("state = 'dense'").select("path", "leader", "set_id")
    ).distinct()


def _assign_clusters(
    doc_sets: DataFrame, sets: DataFrame, edges: DataFrame, checkpoints: CheckpointStore
) -> DataFrame:
    """Sum the per-tile match counts, merge the spanning forests into clusters, and join the result back to documents."""
    components = connected_components(edges, [], checkpoints).withColumnRenamed(
        "node", "set_id"
    )
    grouped = union_by_name(
        [sets, components, edges.selectExpr("src AS set_id", "links")]
    ).groupBy("set_id")
    matched_sets = grouped.agg(
        *named_columns(
            n_links="sum(copies) - 1 + coalesce(sum(links), 0)",
            component="coalesce(min(component), set_id)",
            first="min(first)",
        )
    ).where("n_links > 0")
    representatives = matched_sets.groupBy("component").agg(
        *named_columns(first="min(first)")
    )
    clusters = skew_join(matched_sets.drop("first"), representatives, ["component"])
    return (
        skew_join(doc_sets, clusters, ["set_id"])
        .select(*DOC_KEY, "first", "n_links")
        .distinct()
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], shingle_words: int, seed: int
) -> Iterator[dict]:
    """Compute each text's shingle set hash and size, MinHash signature, and 2-bit sketch (the two lowest bit planes)."""
    multipliers = (
        np.random.default_rng(seed).integers(
            2**32, size=(_NUM_MINHASHES, 1), dtype=np.uint32
        )
        | 1
    )
    for batch in batches:
        set_ids = np.zeros(len(batch), np.uint64)
        sizes = np.zeros(len(batch), np.int32)
        minhashes = np.full((len(batch), _NUM_MINHASHES), 2**32 - 1, np.uint32)
        for row, text in enumerate(batch["text"]):
            shingles = shingle_set(text.as_py(), shingle_words)
            set_ids[row], sizes[row] = xxh3_64_intdigest(shingles), len(shingles)
            high_bits = (shingles >> np.uint64(32)).astype(np.uint32)
            for start in range(0, len(high_bits), _SHINGLES_PER_CHUNK):
                np.minimum(
                    minhashes[row],
                    (multipliers * high_bits[start : start + _SHINGLES_PER_CHUNK]).min(
                        axis=1
                    ),
                    out=minhashes[row],
                )
        bit_planes = np.hstack(
            [np.packbits(minhashes & bit != 0, axis=1) for bit in (1, 2)]
        )
        yield {
            **{name: batch[name] for name in DOC_KEY},
            "set_id": set_ids.view(np.int64),
            "size": sizes,
            "tokens": pa.FixedSizeListArray.from_arrays(
                minhashes.view(np.int32).ravel(), _NUM_MINHASHES
            ),
            "bits": pa.FixedSizeListArray.from_arrays(
                bit_planes.ravel().view(np.int64), _NUM_MINHASHES // 32
            ),
        }


def _group_by_sketch_distance(buckets: pa.Table, radius: float) -> dict:
    """Group each bucket's sets into connected components, joining sketches within Hamming distance ``radius``."""
    paths = buckets["path"].to_numpy()
    set_ids = buckets["set_id"].to_numpy()
    bits = (
        buckets["bits"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(set_ids), 2, -1)
    )
    roots = np.arange(len(set_ids))
    bucket_ends = np.searchsorted(paths, paths, side="right")
    rows, offset = roots.copy(), 1
    while len(rows := rows[rows + offset < bucket_ends[rows]]):
        unmerged = rows[roots[rows] != roots[rows + offset]]
        diff_bits = bits[unmerged] ^ bits[unmerged + offset]
        similar = unmerged[
            np.bitwise_count(diff_bits[:, 0] | diff_bits[:, 1]).sum(axis=1) <= radius
        ]
        roots = union_edges(roots, similar, similar + offset)
        offset = offset + 1
    # Derive the group ID from its members, so repetitions that find the same group emit identical rows.
    group_ids = np.zeros_like(set_ids)
    min_set_ids = set_ids.copy()
    np.add.at(group_ids, roots, set_ids)
    np.minimum.at(min_set_ids, roots, set_ids)
    is_grouped = np.bincount(roots)[roots] > 1
    return {
        "group": group_ids[roots[is_grouped]],
        "leader": min_set_ids[roots[is_grouped]],
        "set_id": set_ids[is_grouped],
    }
