"""Weighted PageRank of many graphs at once.

Most graphs are small, so each graph with at most ``MAX_TASK_EDGES`` edges is solved in a single task, which avoids a
shuffle per iteration. Larger graphs use iterative joins, with each iteration checkpointed to shared storage.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitchledger.distributed.scratch import ScratchSpace, materialize
from pitchledger.distributed.sizing import solve_groups_by_size
from pitchledger.distributed.skew import skew_join
from pitchledger.functions.expressions import named_columns, sum_columns

# About 25 MB of arrays.
MAX_TASK_EDGES = 1_000_000


def pagerank(
    edges: DataFrame,
    keys: Sequence[str],
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_task_edges: int = MAX_TASK_EDGES,
) -> DataFrame:
    """Compute the ``rank`` of every ``node``. Ranks sum to 1 per graph.

    Dangling nodes distribute their rank uniformly over their graph. Iteration stops when no rank changes by more
    than ``tolerance``. Each iteration reduces the error to at most ``damping`` times its previous value.
    """
    return solve_groups_by_size(
        edges.select(*keys, "src", "dst", "weight"),
        keys,
        in_task=partial(_pagerank_local, damping=damping, tolerance=tolerance),
        columns="node long, rank double",
        across_tasks=partial(
            _pagerank_distributed, keys=list(keys), damping=damping, tolerance=tolerance
        ),
        max_task_rows=max_task_edges,
    )


def _pagerank_local(edges: pa.Table, damping: float, tolerance: float) -> dict:
    nodes, endpoints = np.unique(
        np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()]),
        return_inverse=True,
    )
    src, dst = np.split(endpoints, 2)
    n_nodes = len(nodes)
    weight = edges["weight"].to_numpy()
    transition_prob = damping * weight / np.bincount(src, weight)[src]
    rank = np.full(n_nodes, 1 / n_nodes)
    max_delta = np.inf
    while max_delta > tolerance:
        inflow = np.bincount(dst, rank[src] * transition_prob, n_nodes)
        prev_rank = rank
        rank = inflow + (1 - inflow.sum()) / n_nodes
        max_delta = np.abs(rank - prev_rank).max()
    return {"node": nodes, "rank": rank}


def _pagerank_distributed(
    edges: DataFrame, keys: list[str], damping: float, tolerance: float
) -> DataFrame:
    with ScratchSpace(edges.sparkSession, "pagerank") as scratch:
        out_weights = edges.groupBy(*keys, "src").agg(
            *named_columns(outflow="sum(weight)")
        )
        links = scratch.keep(
            skew_join(edges, out_weights, [*keys, "src"]).select(
                *keys,
                "dst",
                *named_columns(node="src", share=f"{damping}D * weight / outflow"),
            )
        )
        nodes = links.selectExpr(*keys, "explode(array(node, dst)) AS node").distinct()
        inflow = scratch.keep(
            nodes.select("*", *named_columns(received="0D", previous="0D"))
        )
        while True:
            # Distribute the rank not propagated along edges (teleportation and dangling nodes) uniformly.
            teleport = inflow.groupBy(*keys).agg(
                *named_columns(rest="(1 - sum(received)) / count(*)")
            )
            ranks, metrics = scratch.keep_and_measure(
                skew_join(inflow, teleport, keys).select(
                    *keys, "node", "previous", *named_columns(rank="received + rest")
                ),
                change="max(abs(rank - previous))",
            )
            if metrics["change"] <= tolerance:
                return materialize(ranks.drop("previous"), "ranks")
            contributions = links.join(ranks, [*keys, "node"]).select(
                *keys,
                *named_columns(node="dst", received="rank * share", previous="0D"),
            )
            prev_ranks = ranks.select(
                *keys, "node", *named_columns(received="0D", previous="rank")
            )
            inflow = scratch.keep(
                contributions.union(prev_ranks)
                .groupBy(*keys, "node")
                .agg(*sum_columns("received", "previous"))
            )
