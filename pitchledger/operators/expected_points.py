"""Exact win, draw and loss probabilities from the shots of a match.

Each shot is an independent Bernoulli trial, so the distribution of the goal difference (home minus away) is the
convolution of one two-point distribution per shot. A distribution is stored as ``odds``, the probabilities of
consecutive goal differences starting at ``lowest``.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitchledger.distributed.scratch import materialize
from pitchledger.distributed.sizing import find_oversized_groups, get_parallelism
from pitchledger.distributed.skew import skew_join
from pitchledger.functions.events import IS_SHOT
from pitchledger.functions.expressions import named_columns, with_columns
from pitchledger.operators.teams import POINTS_PER_WIN

# Convolving chances one at a time takes quadratic time. A match with more than this many is therefore split into
# small hash buckets (bundles), whose distributions are merged by tree aggregation.
MAX_CHANCES = 512
BUNDLES_PER_MAX_CHANCES = 16
MERGE_FAN_IN = 128
COPY_BLOCK_SIZE = 500_000


def compute_expected_points(
    headers: DataFrame, events: DataFrame, max_chances: int = MAX_CHANCES
) -> DataFrame:
    """Compute the home win, draw and away win probabilities and each side's expected points per match."""
    shots = events.where(
        f"{IS_SHOT} AND xg IS NOT NULL AND match_id IS NOT NULL"
    ).select("match_id", "team_id", "xg")
    is_oversized = find_oversized_groups(shots, ["match_id"], max_chances)
    distributions = _convolve_chances(
        _build_side_chances(headers, shots.where(f"NOT ({is_oversized or 'false'})")),
        "match_id",
    )
    if is_oversized:
        bundle_size = math.ceil(max_chances / BUNDLES_PER_MAX_CHANCES)
        distributions = distributions.unionByName(
            _convolve_in_bundles(headers, shots.where(is_oversized), bundle_size)
        )

    def probability_sql(comparison: str, default: int) -> str:
        matching_odds = f"filter(odds, (p, i) -> lowest + i {comparison} 0)"
        return f"least(coalesce(aggregate({matching_odds}, 0D, (total, p) -> total + p), {default}), 1)"

    points_exprs = {
        f"{side}_points": f"{POINTS_PER_WIN} * p_{side} + p_draw"
        for side in ("home", "away")
    }
    return (
        headers.join(distributions, "match_id", "left")
        .select(
            "match_id",
            *named_columns(
                p_home=probability_sql(">", 0),
                p_draw=probability_sql("=", 1),
                p_away=probability_sql("<", 0),
            ),
        )
        .select("*", *named_columns(**points_exprs))
    )


def _build_side_chances(headers: DataFrame, shots: DataFrame) -> DataFrame:
    """Return each shot once per side with its team id, with the probabilities of the ``lower`` and ``upper`` goal difference."""
    return (
        shots.join(
            headers.select("match_id", "home_team_id", "away_team_id"), "match_id"
        )
        .selectExpr(
            "*",
            "stack(2, home_team_id, 0, 1 - xg, xg, away_team_id, -1, xg, 1 - xg) AS (side_id, lowest, lower, upper)",
        )
        .where("team_id = side_id")
    )


def _convolve_chances(chances: DataFrame, *keys: str) -> DataFrame:
    """Convolve chances into one distribution per key. Sorting makes floating-point results independent of row order."""
    odds_sql = """
        aggregate(
            sort_array(collect_list(struct(lower, upper))),
            array(1D),
            (odds, chance) -> zip_with(
                concat(odds, array(0D)),
                concat(array(0D), odds),
                (same, one_less) -> same * chance.lower + one_less * chance.upper))
    """
    return chances.groupBy(*keys).agg(
        *named_columns(lowest="sum(lowest)", odds=odds_sql)
    )


def _convolve_in_bundles(
    headers: DataFrame, shots: DataFrame, bundle_size: int
) -> DataFrame:
    """Compute one distribution per match without any task holding more than a bundle of its chances.

    Shots are assigned to bundles by hash, so task retries are deterministic. Identical shots would all hash to the
    same bundle, so they are counted and then re-expanded block by block, with a sequence number as salt.
    """
    num_partitions = get_parallelism(shots)
    shot_counts = materialize(
        shots.groupBy("match_id", "team_id", "xg").count(), "crowded-shots"
    )
    bundle_counts = shot_counts.groupBy("match_id").agg(
        *named_columns(bundles=f"ceil(sum(count) / {bundle_size})")
    )
    bundled_shots = (
        skew_join(shot_counts, bundle_counts, ["match_id"])
        .selectExpr(
            "*", f"explode(sequence(0, count - 1, {COPY_BLOCK_SIZE})) AS block_start"
        )
        .repartition(num_partitions, "match_id", "team_id", "xg", "block_start")
        .selectExpr(
            "*",
            f"explode(sequence(block_start, least(block_start + {COPY_BLOCK_SIZE}, count) - 1)) AS copy",
        )
        .selectExpr(
            "match_id",
            "team_id",
            "xg",
            "pmod(xxhash64(team_id, xg, copy), bundles) AS bundle",
        )
    )
    distributions = _convolve_chances(
        _build_side_chances(headers, bundled_shots).repartition(
            num_partitions, "match_id", "bundle"
        ),
        "match_id",
        "bundle",
    )
    num_bundles = bundle_counts.selectExpr("max(bundles)").first()[0]
    while num_bundles > 1:
        distributions = (
            with_columns(distributions, bundle=f"bundle DIV {MERGE_FAN_IN}")
            .repartition(num_partitions, "match_id", "bundle")
            .groupBy("match_id", "bundle")
            .agg(
                *named_columns(
                    lowest="sum(lowest)", parts="sort_array(collect_list(odds))"
                )
            )
            .mapInArrow(
                _convolve_parts,
                "match_id long, bundle long, lowest long, odds array<double>",
            )
        )
        num_bundles = math.ceil(num_bundles / MERGE_FAN_IN)
    return distributions.drop("bundle")


def _convolve_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convolve each row's partial distributions into one.

    Tails that underflow a double are trimmed, so n chances need only about sqrt(n) entries.
    """
    for batch in batches:
        merged_rows = []
        for row in batch.to_pylist():
            odds = np.ones(1)
            for part in row.pop("parts"):
                odds = np.convolve(odds, part)
                first, last = np.flatnonzero(odds >= np.finfo(float).tiny)[[0, -1]]
                odds, row["lowest"] = odds[first : last + 1], row["lowest"] + first
            merged_rows.append({**row, "odds": odds})
        yield pa.RecordBatch.from_pylist(merged_rows)
