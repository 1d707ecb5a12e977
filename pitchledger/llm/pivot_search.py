"""Exact top-k search by inner product, with a pivot table to skip candidates.

Every vector's distances to a few dozen pivots are computed once. By the triangle inequality, the largest difference
between the rows of a query and a candidate is a lower bound on their distance, and with their lengths that gives an
upper bound on their inner product. Candidates are scored in the order of that bound, until the next bound is below
the k-th best score (Micó, Oncina and Vidal, "A New Version of the Nearest-Neighbour Approximating and Eliminating
Search Algorithm", 1994).

The same bound spares whole blocks. Candidates are cut into blocks of bounded size by their nearest pivot and length,
and each block keeps its range of distances to every pivot. A query first searches its closest block. Its k-th score
there is a floor, and it is then sent only to the blocks whose bound reaches that. Neither side is broadcast or has to
fit anywhere whole.
"""

import math
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from pitchledger.distributed.scratch import CountedDataFrame
from pitchledger.distributed.sizing import get_parallelism
from pitchledger.distributed.skew import top_n_per_key, skew_join
from pitchledger.functions.expressions import (
    with_column_once,
    named_columns,
    with_columns,
)
from pitchledger.llm.documents import CheckpointStore

_PIVOT_SAMPLE_SIZE = 2_048
_INITIAL_CANDIDATES = 32
# A task bounds about this many blocks for as many queries at a time.
_BOUNDS_BATCH_SIZE = 256
# Stands for any score that is too large for 64 bits, with its sign.
_OVERFLOW_SENTINEL = 2**63 - 1
# The narrowest type in which sums below each limit are exact. Beyond the last, Python's own integers are.
_EXACT_DTYPE_BY_LIMIT = {
    2**24: np.float32,
    2**53: np.float64,
    2**62: np.int64,
    math.inf: object,
}
# Bounds are widened by this share, far more than rounding can cost them.
_BOUND_TOLERANCE = 1e-9


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``, the floor of ``scale`` times each component of ``embedding``.

    A vector with a null or non-finite component becomes null, so that it takes no part in a search. A finite
    component that does not fit 64 bits raises an error.
    """
    scaled = f"{int(scale)} * double(x)"
    component = f"IF(abs({scaled}) < {2**63}D, floor({scaled}), raise_error(concat('too large for 64 bits: ', x)))"
    is_finite = "forall(embedding, x -> abs(double(x)) < double('Infinity'))"
    return embeddings.selectExpr(
        "vec_id",
        f"IF({is_finite}, transform(embedding, x -> {component}), NULL) AS vector",
    )


def find_top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    pivots: int = 32,
    query_block: int = 1_024,
    candidate_block: int = 4_096,
) -> DataFrame:
    """Each query's ``k`` best candidates other than itself: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both tables have a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the smaller id.
    Rows take no part if the id, the vector or a component is null. Vectors of any length and size are scored exactly,
    shorter ones padded with zeros; only a returned score that does not fit 64 bits raises an error. Repeated rows
    count once, and different queries with one id share a ranking. Without candidates a query has no rows.
    """
    if min(k, pivots, query_block, candidate_block) < 1:
        raise ValueError("k, pivots and the block sizes must be positive")
    steps = CheckpointStore(candidates.sparkSession, "pivots")
    sample = (
        _filter_valid_vectors(candidates)
        .orderBy(xxhash64("vec_id"))
        .limit(_PIVOT_SAMPLE_SIZE)
        .toArrow()
    )
    chosen = _select_farthest_first_pivots(
        _to_padded_matrix(sample["vector"].combine_chunks()).astype(float), pivots
    )

    def distances(vectors: pa.Array) -> pa.Array:
        points = _to_padded_matrix(vectors, chosen.shape[1]).astype(float)
        padded = np.pad(chosen, [(0, 0), (0, points.shape[1] - chosen.shape[1])])
        table = np.stack(
            [np.linalg.norm(points - pivot, axis=1) for pivot in padded], axis=1
        )
        return pa.FixedSizeListArray.from_arrays(table.ravel(), len(chosen)).cast(
            pa.list_(pa.float64())
        )

    measure = arrow_udf(distances, "array<double>")
    (asked, query_count), (offered, _) = (
        steps.keep_and_count(
            _filter_valid_vectors(rows)
            .distinct()
            .withColumn("distances", measure("vector"))
        )
        for rows in (queries, candidates)
    )
    asked = with_columns(
        asked, query="xxhash64(vec_id, vector)", floor="double('-Infinity')"
    )
    offered = steps.keep(_in_blocks(offered, candidate_block))
    boxes = steps.keep_and_count(_compute_bounding_boxes(offered))

    def ranked(scores: DataFrame) -> DataFrame:
        return top_n_per_key(scores, ["query_id"], ["score DESC", "vec_id"], k)

    closest = named_columns(home="min(struct(apart, -ceiling, block)).block")
    asked = steps.keep(
        asked.join(
            _compute_block_bounds(asked, query_count, boxes)
            .groupBy("query")
            .agg(*closest),
            "query",
        )
    )
    at_home = steps.keep(
        _searched(with_columns(asked, block="home"), offered, k, query_block)
    )
    floors = (
        ranked(at_home).where(f"place = {k}").selectExpr("query_id AS vec_id", "score")
    )
    asked = steps.keep(
        with_columns(
            asked.join(floors, "vec_id", "left"), floor="coalesce(double(score), floor)"
        )
    )
    visits = _compute_block_bounds(asked, query_count, boxes).where(
        "block != home AND ceiling >= floor"
    )
    score = f"IF(abs(score) < {_OVERFLOW_SENTINEL}, score, raise_error(concat('a score exceeds 64 bits for query ', query_id)))"
    best = ranked(at_home.union(_searched(visits, offered, k, query_block)))
    return best.selectExpr("query_id", "place AS rank", "vec_id", f"{score} AS score")


def find_top_k_candidates(
    query: np.ndarray,
    ceilings: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """The ids and scores of the ``k`` best vectors, and how many were scored. A ceiling of minus infinity excludes."""
    order = np.argsort(-ceilings)[: np.count_nonzero(ceilings > -np.inf)]
    best = order[:0]
    scores = np.zeros(0, np.int64)
    done = 0
    while done < len(order) and (len(best) < k or ceilings[order[done]] >= scores[-1]):
        batch = order[done : 2 * done + _INITIAL_CANDIDATES]
        if len(best) == k:
            batch = batch[ceilings[batch] >= scores[-1]]
        done = done + len(batch)
        found = vectors.take(batch, axis=0) @ query
        found = (
            found.clip(-_OVERFLOW_SENTINEL, _OVERFLOW_SENTINEL)
            if found.dtype == object
            else found
        ).astype(np.int64)
        good = found >= scores[-1] if len(best) == k else slice(None)
        best = np.append(best, batch[good])
        scores = np.append(scores, found[good])
        top = np.lexsort((ids[best], -scores))[:k]
        best, scores = best[top], scores[top]
    return ids[best], scores, done


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS given"
    )
    typed = with_column_once(typed, "vector", "given").drop("given")
    return typed.where("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _in_blocks(candidates: DataFrame, size: int) -> DataFrame:
    """Add a ``block`` of at most ``size`` rows with one nearest pivot and similar lengths. The result must be stored.

    The first pivot is the origin, so the first distance is a vector's length.
    """
    others = "slice(distances, 2, size(distances))"
    placed = with_columns(
        candidates,
        cell=f"array_position({others}, array_min({others}))",
        length="distances[0]",
    )
    order = ["cell", "length", "vec_id"]
    arranged = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    return with_columns(
        arranged, block=f"xxhash64(cell, monotonically_increasing_id() DIV {size})"
    )


def _compute_bounding_boxes(candidates: DataFrame) -> DataFrame:
    """For each ``block``, the ``lows`` and ``highs`` of its distances to the pivots."""
    distances = candidates.selectExpr(
        "block", "posexplode(distances) AS (pivot, distance)"
    )
    sides = distances.groupBy("block", "pivot").agg(
        *named_columns(low="min(distance)", high="max(distance)")
    )
    boxes = sides.groupBy("block").agg(
        *named_columns(box="sort_array(collect_list(struct(pivot, low, high)))")
    )
    return boxes.selectExpr("block", "box.low AS lows", "box.high AS highs")


def _compute_block_bounds(
    queries: DataFrame, query_count: int, boxes: CountedDataFrame
) -> DataFrame:
    """Each query with each ``block``: how far ``apart`` they are at least, and a ``ceiling`` on its scores there."""
    lots, pages = (
        math.ceil(count / _BOUNDS_BATCH_SIZE) or 1
        for count in (query_count, boxes.size)
    )
    queries = queries.selectExpr(
        "*",
        f"pmod(query, {lots}) AS lot",
        f"explode(sequence(0L, {pages - 1}L)) AS page",
    )
    blocks = boxes.rows.selectExpr(
        "*",
        f"explode(sequence(0L, {lots - 1}L)) AS lot",
        f"pmod(block, {pages}) AS page",
    )
    gap = "array_max(transform(distances, (own, i) -> greatest(lows[i] - own, own - highs[i])))"
    blur = f"{_BOUND_TOLERANCE} * (array_max(distances) + array_max(highs))"
    paired = with_column_once(
        queries.join(blocks, ["lot", "page"]), "apart", f"greatest({gap} - {blur}, 0)"
    )
    by_distance = f"((pow(distances[0], 2) + pow(highs[0], 2)) * (1 + {_BOUND_TOLERANCE}) - pow(apart, 2)) / 2"
    return with_columns(
        paired,
        ceiling=f"least({by_distance}, distances[0] * highs[0] * (1 + {_BOUND_TOLERANCE}))",
    )


def _searched(
    visits: DataFrame, candidates: DataFrame, k: int, query_block: int
) -> DataFrame:
    """The best scores of each visit of a query to a ``block``. A block with many visitors is searched in parts."""
    parts = visits.groupBy("block").agg(
        *named_columns(parts=f"ceil(count(*) / {query_block})")
    )

    def tiled(rows: DataFrame, part: str, *more: str):
        placed = skew_join(rows, parts, ["block"]).selectExpr(
            "block", part, "vec_id", "vector", "distances", *more
        )
        return placed.repartition(get_parallelism(rows), "block", "part").groupBy(
            "block", "part"
        )

    by_query = tiled(visits, "pmod(query, parts) AS part", "floor")
    by_candidate = tiled(candidates, "explode(sequence(0L, parts - 1)) AS part")
    return by_query.cogroup(by_candidate).applyInArrow(
        lambda left, right: _search_tile(left, right, k),
        "query_id long, vec_id long, score long",
    )


def _to_padded_matrix(lists: pa.Array, least_width: int = 0) -> np.ndarray:
    """Lists as the rows of a matrix, padded with zeros."""
    sizes = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=least_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def _select_farthest_first_pivots(points: np.ndarray, count: int) -> np.ndarray:
    """The origin, and then again and again the point that is farthest from those chosen so far."""
    chosen = [np.zeros(points.shape[1])]
    nearest = np.full(len(points), np.inf)
    for _ in range(min(count - 1, len(points))):
        nearest = np.minimum(nearest, np.linalg.norm(points - chosen[-1], axis=1))
        chosen.append(points[nearest.argmax()])
    return np.array(chosen)


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    found = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(candidates):
        both = partial(np.split, indices_or_sections=[len(queries)])
        rows = pa.concat_tables([queries, candidates], promote_options="default")
        vectors, distances = (
            _to_padded_matrix(rows[name].combine_chunks())
            for name in ("vector", "distances")
        )
        (query_ids, ids), (asked, offered) = both(rows["vec_id"].to_numpy()), both(
            vectors
        )
        query_squares, squares = both(
            np.square(vectors, dtype=float).sum(axis=1) * (1 + _BOUND_TOLERANCE)
        )
        offered_as = cache(offered.astype)
        longest = squares.max(initial=1)
        table = np.ascontiguousarray(distances[len(queries) :].T)
        blur = _BOUND_TOLERANCE * distances.max()
        gaps = np.empty_like(table)
        floors = queries["floor"].to_numpy()
        for query_id, query, own, square, floor in zip(
            query_ids, asked, distances, query_squares, floors
        ):
            np.subtract(table, own[:, None], out=gaps)
            apart = np.maximum(np.abs(gaps, out=gaps).max(axis=0) - blur, 0)
            ceilings = (square + squares - apart**2) / 2
            ceilings[(ids == query_id) | (ceilings < floor)] = -np.inf
            # No partial sum exceeds the product of the lengths.
            number = next(
                kind
                for limit, kind in _EXACT_DTYPE_BY_LIMIT.items()
                if math.sqrt(max(square, 1) * longest) < limit
            )
            best, scores, _ = find_top_k_candidates(
                query.astype(number), ceilings, offered_as(number), ids, k
            )
            found.append(np.array([np.full(len(best), query_id), best, scores]))
    return pa.table(
        list(np.concatenate(found, axis=1)), ["query_id", "vec_id", "score"]
    )
