"""Pass networks, player centrality and frequent passer-recipient pairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pitchledger.distributed.pagerank import pagerank
from pitchledger.distributed.scratch import materialize
from pitchledger.distributed.skew import skew_join
from pitchledger.functions.events import IS_COMPLETED_PASS
from pitchledger.functions.expressions import named_columns, sum_columns

SQUAD_KEY = ("season", "team_id")
PASS_PAIR_KEY = ("player_id", "recipient_id")


def pass_network(headers: DataFrame, events: DataFrame) -> DataFrame:
    """Count completed passes per season, team, passer and recipient, with the share of the passer's total and return passes."""
    edges = materialize(_build_pass_edges(headers, events), "pass-links")
    passer_totals = edges.groupBy(*SQUAD_KEY, "player_id").agg(
        *named_columns(made="sum(passes)")
    )
    pair_window = f"PARTITION BY {', '.join(SQUAD_KEY)}, least({', '.join(PASS_PAIR_KEY)}), greatest({', '.join(PASS_PAIR_KEY)})"
    return skew_join(edges, passer_totals, [*SQUAD_KEY, "player_id"]).select(
        *edges.columns,
        *named_columns(
            share="passes / made",
            return_passes=f"sum(passes) OVER ({pair_window}) - passes",
        ),
    )


def compute_pass_centrality(headers: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each player's PageRank in their team's pass network per season, as a measure of involvement in play."""
    weighted_edges = _build_pass_edges(headers, events).select(
        *SQUAD_KEY, *named_columns(src="player_id", dst="recipient_id", weight="passes")
    )
    edges = materialize(weighted_edges, "pass-links")
    pass_totals = (
        edges.selectExpr(
            *SQUAD_KEY,
            "stack(2, src, weight, 0L, dst, 0L, weight) AS (node, passes_made, passes_received)",
        )
        .groupBy(*SQUAD_KEY, "node")
        .agg(*sum_columns("passes_made", "passes_received"))
    )
    return pass_totals.join(
        pagerank(edges, SQUAD_KEY), [*SQUAD_KEY, "node"]
    ).withColumnsRenamed({"node": "player_id", "rank": "centrality"})


def find_frequent_pass_pairs(events: DataFrame, one_in: int = 2_000) -> DataFrame:
    """Return the passer-recipient pairs that account for at least ``1 / one_in`` of all completed passes.

    Counts are exact. Map-side partial aggregation keeps the most frequent pairs cheap to shuffle.
    """
    completed_passes = events.where(f"{IS_COMPLETED_PASS} AND recipient_id IS NOT NULL")
    pair_counts = completed_passes.groupBy(*PASS_PAIR_KEY).agg(
        *named_columns(passes="count(*)")
    )
    pairs_with_total = pair_counts.withColumn(
        "total_passes", pair_counts.selectExpr("sum(passes)").scalar()
    )
    return pairs_with_total.where(col("passes") * one_in >= col("total_passes"))


def _build_pass_edges(headers: DataFrame, events: DataFrame) -> DataFrame:
    match_edges = (
        events.where(f"{IS_COMPLETED_PASS} AND recipient_id != player_id")
        .groupBy("match_id", "team_id", *PASS_PAIR_KEY)
        .agg(*named_columns(passes="count(*)"), *sum_columns("x", "y"))
    )
    return (
        match_edges.join(headers, "match_id")
        .groupBy(*SQUAD_KEY, *PASS_PAIR_KEY)
        .agg(
            *sum_columns("passes"),
            *named_columns(
                matches="count(*)",
                mean_x="sum(x) / sum(passes)",
                mean_y="sum(y) / sum(passes)",
            ),
        )
    )
