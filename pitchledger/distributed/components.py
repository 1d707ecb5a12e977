"""Connected components of many graphs at once.

Each task first contracts its local edges into stars. Large-star and small-star steps then merge the stars
across partitions; see Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, even a long chain converges in logarithmically many steps, and no graph has to fit in one task.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from pitchledger.distributed.batches import batch_by_weight
from pitchledger.distributed.scratch import ScratchSpace
from pitchledger.distributed.skew import skew_join
from pitchledger.functions.expressions import named_columns

# About 30 MB of arrays.
MAX_EDGES_PER_BATCH = 250_000


def connected_components(
    edges: DataFrame,
    keys: Sequence[str],
    scratch: ScratchSpace,
    batch_size: int = MAX_EDGES_PER_BATCH,
) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node id in it. Self-loops are ignored.

    ``keys`` identify the graph of each edge from ``src`` to ``dst``. The result is valid while ``scratch`` is open.
    """

    def contract_and_checkpoint(links: DataFrame) -> DataFrame:
        return scratch.keep(_contract_edges(links, keys, batch_size))

    def join_min_neighbour(links: DataFrame) -> tuple[DataFrame, DataFrame]:
        min_neighbours = links.groupBy(*keys, "src").agg(
            *named_columns(smallest="least(src, min(dst))")
        )
        return skew_join(links, min_neighbours, [*keys, "src"]), min_neighbours

    links = contract_and_checkpoint(
        edges.where("src != dst").selectExpr(
            *keys, "bigint(src) AS src", "bigint(dst) AS dst"
        )
    )
    while not _is_star_forest(links, keys):
        neighbours, _ = join_min_neighbour(
            links.selectExpr(*keys, "stack(2, src, dst, dst, src) AS (src, dst)")
        )
        large_star = neighbours.where("dst > src").selectExpr(
            *keys, "dst AS src", "smallest AS dst"
        )
        smaller_neighbours, min_edges = join_min_neighbour(scratch.keep(large_star))
        small_star = smaller_neighbours.where("dst != smallest").selectExpr(
            *keys, "dst AS src", "smallest AS dst"
        )
        links = contract_and_checkpoint(small_star.union(min_edges))
    return links.selectExpr(
        *keys, "explode(array(src, dst)) AS node", "dst AS component"
    ).distinct()


def union_edges(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge edges into a union-find forest, where ``roots`` maps each index to the smallest index in its tree."""
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _contract_edges(
    edges: DataFrame, keys: Sequence[str], batch_size: int
) -> DataFrame:
    """Point each node at the smallest id reachable within its batch of edges, preserving connectivity."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(offset, batch_size)
            for batch in batches
            for offset in range(0, len(batch), batch_size)
        )
        for chunk in map(
            pa.Table.from_batches, batch_by_weight(slices, len, batch_size)
        ):
            endpoints = pa.concat_tables(
                pa.table(chunk.drop(column).columns, [*keys, "src"])
                for column in ("dst", "src")
            )
            node_idx = (
                endpoints.to_pandas(types_mapper=pd.ArrowDtype)
                .groupby([*keys, "src"], dropna=False)
                .ngroup()
                .to_numpy()
            )
            first_rows = np.unique(node_idx, return_index=True)[1]
            roots = union_edges(np.arange(len(first_rows)), *np.split(node_idx, 2))
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            root_ids = endpoints["src"].take(first_rows[roots[non_roots]])
            yield from endpoints.take(first_rows[non_roots]).append_column(
                "dst", root_ids
            ).to_batches()

    return edges.mapInArrow(contract_partition, edges.schema.toNullable())


def _is_star_forest(edges: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    adjacency = edges.selectExpr(*keys, "stack(2, src, dst, dst, src) AS (node, other)")
    nodes = adjacency.groupBy(*keys, "node").agg(
        *named_columns(unsettled="min(other) < node AND min(other) != max(other)")
    )
    return nodes.where("unsettled").isEmpty()
