"""Exact k-nearest-neighbour search in low dimensions, without an all-pairs comparison.

A k-d tree partitions the space into cells with roughly equal point counts. Searching a point's own cell gives an
upper bound on the distance to its k-th neighbour, so only the other cells within that radius need to be searched.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitchledger.distributed.scratch import ScratchSpace
from pitchledger.distributed.sizing import get_parallelism
from pitchledger.distributed.skew import top_n_per_key, skew_join
from pitchledger.functions.expressions import named_columns, with_columns

POINTS_PER_CELL = 1_000
# Sampling only determines the cell boundaries and uses at most about half a million points.
SAMPLE_PER_CELL = 16
MAX_TREE_DEPTH = 15
# Maximum number of distances a task holds in memory at once.
MAX_DISTANCES_PER_BLOCK = 250_000


@dataclass(frozen=True)
class KDTree:
    """A complete k-d tree in heap order: node n has children 2n and 2n + 1, and the leaves are the cells."""

    depth: int
    axis: np.ndarray
    cut: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> Self:
        """Build the tree by recursively splitting the sample at the median of its highest-variance axis."""
        axis = np.zeros(2**depth, dtype=int)
        thresholds = np.full(2**depth, np.inf)
        points_by_node = {1: sample}
        for node in range(1, 2**depth):
            points = points_by_node.pop(node)
            if len(points) > 1:
                axis[node] = points.var(axis=0).argmax()
                values = points[:, axis[node]]
                thresholds[node] = min(
                    np.median(values), np.nextafter(values.max(), -np.inf)
                )
            is_right = points[:, axis[node]] > thresholds[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~is_right],
                points[is_right],
            )
        return cls(depth, axis, thresholds)

    def cells_near(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point indices and cells: each point's own cell and any other within its radius."""
        row = np.arange(len(points))
        node = np.ones(len(points), dtype=np.int64)
        axis_distances = np.zeros_like(points)
        for _ in range(self.depth):
            axis = self.axis[node]
            offset = points[row, axis] - self.cut[node]
            near_child = 2 * node + (offset > 0)
            far_distances = axis_distances.copy()
            far_distances[np.arange(len(row)), axis] = np.abs(offset)
            in_radius = np.linalg.norm(far_distances, axis=1) <= radius[row] * (
                1 + 1e-12
            )
            row = np.concatenate([row, row[in_radius]])
            node = np.concatenate([near_child, near_child[in_radius] ^ 1])
            axis_distances = np.concatenate([axis_distances, far_distances[in_radius]])
        return row, node


def nearest_neighbours(
    points: DataFrame,
    coordinates: Sequence[str],
    k: int,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Return the ``k`` nearest other points for each ``id`` as ``neighbour_no``, ``neighbour_id`` and ``distance``.

    Distances are Euclidean and ties go to the smaller id. ``points`` is read twice, so it should be materialized.
    """
    scratch = ScratchSpace(points.sparkSession, "neighbours")
    n_candidates = k + 1

    # Points with identical coordinates share one search, and only the k + 1 smallest ids among them can be neighbours.
    eligible, size = scratch.keep_and_count(
        top_n_per_key(
            points.select("id", *coordinates), coordinates, ["id"], n_candidates
        )
    )
    tree = _fit_tree(eligible.select(*coordinates), size, points_per_cell)
    indexed_points = _assign_cells(
        with_columns(eligible, radius="-1D"), tree, coordinates
    ).drop("radius")

    results = _search_cells(
        indexed_points.where("place = 1"), indexed_points, coordinates, n_candidates
    )
    if tree.depth:
        results = scratch.keep(results)
        radius = (
            f"coalesce(get(distances, {n_candidates - 1}), double('inf')) AS radius"
        )
        queries = _assign_cells(
            results.selectExpr(*coordinates, "cell AS home", radius), tree, coordinates
        )
        results = results.union(
            _search_cells(
                queries.where("cell != home"), indexed_points, coordinates, n_candidates
            )
        )

    candidates = results.selectExpr(
        *coordinates, "inline(arrays_zip(distances, ids)) AS (distance, neighbour_id)"
    )
    top_candidates = (
        top_n_per_key(
            candidates, coordinates, ["distance", "neighbour_id"], n_candidates
        )
        .groupBy(*coordinates)
        .agg(
            *named_columns(
                shortlist="sort_array(collect_list(struct(distance, neighbour_id)))"
            )
        )
    )
    neighbours_sql = (
        f"slice(filter(shortlist, entry -> entry.neighbour_id != id), 1, {k})"
    )
    return (
        skew_join(points, top_candidates, coordinates)
        .selectExpr("id", f"posexplode({neighbours_sql}) AS (position, entry)")
        .selectExpr(
            "id", "position + 1 AS neighbour_no", "entry.neighbour_id", "entry.distance"
        )
    )


def _fit_tree(points: DataFrame, size: int, points_per_cell: int) -> KDTree:
    depth = min(math.ceil(math.log2(max(size / points_per_cell, 1))), MAX_TREE_DEPTH)
    if depth == 0:
        return KDTree.fit(np.empty((0, len(points.columns))), depth)
    sample = points.sample(
        min(1.0, SAMPLE_PER_CELL * 2**depth / size), seed=0
    ).toArrow()
    return KDTree.fit(_to_matrix(sample, points.columns), depth)


def _assign_cells(
    points: DataFrame, tree: KDTree, coordinates: Sequence[str]
) -> DataFrame:
    """Emit one row per point and ``cell`` within its ``radius``. A negative radius yields only the point's own cell."""

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, cells = tree.cells_near(
                _to_matrix(batch, coordinates), batch["radius"].to_numpy()
            )
            yield batch.take(rows).append_column("cell", pa.array(cells))

    return points.mapInArrow(
        assign_partition, f"{points.schema.toNullable().toDDL()}, cell long"
    )


def _search_cells(
    queries: DataFrame, points: DataFrame, coordinates: Sequence[str], k: int
) -> DataFrame:
    """Return each query with the ``distances`` and ``ids`` of the ``k`` nearest points in its ``cell``, nearest first."""

    def search_cell(cell_queries: pa.Table, cell_points: pa.Table) -> pa.Table:
        cell_points = cell_points.sort_by("id")
        distances, indices = _find_k_nearest(
            _to_matrix(cell_queries, coordinates),
            _to_matrix(cell_points, coordinates),
            k,
        )
        offsets = np.arange(len(distances) + 1, dtype=np.int32) * distances.shape[1]
        for name, values in (
            ("distances", distances),
            ("ids", cell_points["id"].to_numpy()[indices]),
        ):
            cell_queries = cell_queries.append_column(
                name, pa.ListArray.from_arrays(offsets, values.ravel())
            )
        return cell_queries

    def group_by_cell(df: DataFrame, *columns: str):
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        aliased_df = df.select(
            *named_columns(**{column: column for column in ("cell", *columns)})
        )
        return aliased_df.repartition(get_parallelism(df), "cell").groupBy("cell")

    coordinates_ddl = ", ".join(f"{name} double" for name in coordinates)
    cogrouped = group_by_cell(queries, *coordinates).cogroup(
        group_by_cell(points, "id", *coordinates)
    )
    return cogrouped.applyInArrow(
        search_cell,
        f"cell long, {coordinates_ddl}, distances array<double>, ids array<long>",
    )


def _find_k_nearest(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances and indices of the ``k`` nearest points to each query. Ties go to the lower index."""
    k = min(k, len(points))
    distances = np.empty((len(queries), k))
    indices = np.empty((len(queries), k), dtype=np.int64)
    block_size = max(1, MAX_DISTANCES_PER_BLOCK // max(len(points), 1))
    for start in range(0, len(queries), block_size):
        block = slice(start, start + block_size)
        sq_distances = sum(
            (queries[block, [axis]] - points[:, axis]) ** 2
            for axis in range(queries.shape[1])
        )
        rows = np.arange(len(sq_distances))
        for rank in range(k):
            nearest = sq_distances.argmin(axis=1)
            indices[block, rank], distances[block, rank] = nearest, np.sqrt(
                sq_distances[rows, nearest]
            )
            sq_distances[rows, nearest] = np.inf
    return distances, indices


def _to_matrix(table: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    return np.array([table[column].to_numpy() for column in columns], dtype=float).T
