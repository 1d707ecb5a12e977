"""Adjusted plus-minus: each player's effect on goal margin, controlling for teammates and opponents via ridge regression."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from pitchledger.distributed.linear import solve_linear
from pitchledger.distributed.scratch import CountedDataFrame, ScratchSpace, materialize
from pitchledger.distributed.sizing import MAX_LISTED_GROUPS, find_oversized_groups
from pitchledger.distributed.skew import last_row_per_key, skew_join
from pitchledger.distributed.sparse import SparseMatrix
from pitchledger.functions.expressions import (
    named_columns,
    union_by_name,
    sum_columns,
    with_columns,
)

RIDGE_PENALTY = 10

# Clubs are hash-partitioned into blocks (`lot`) of about this many appearances. Each matrix bucket holds several blocks.
APPEARANCES_PER_LOT = 10_000
# A regular has more matches than this, and a large enough share of all appearances that at most MAX_REGULARS qualify.
MIN_MATCHES_FOR_REGULAR = 100
MAX_REGULARS = 5_000
SQUAD_SIZE = 32

# Home advantage is the intercept: an extra, unpenalised variable with weight 1 in every match.
_VARIABLE_KEY = ["is_player", "player_id"]


def compute_player_plus_minus(
    headers: DataFrame, rosters: DataFrame, tolerance: float = 2e-4
) -> DataFrame:
    """Return each player's included matches and minutes, ``rating`` per 90 minutes, and the global ``home_advantage``.

    A match is included if its teams differ and both have a player with minutes. Materializing the normal equations
    would pair all players in a match, so the solver is matrix-free: each product maps players to matches and back.
    Iteration stops when no residual exceeds ``tolerance``; the error in the ratings is then several times smaller.
    """
    # The club is only used for partitioning. A match has at most two clubs, even if its id has duplicate headers.
    club_exprs = {
        f"{side}_club": f"min({side}_team_id) OVER (PARTITION BY match_id)"
        for side in ("home", "away")
    }
    headers_with_clubs = with_columns(
        headers.where("home_team_id != away_team_id"), **club_exprs
    )
    appearances = (
        rosters.where("player_id IS NOT NULL AND minutes > 0")
        .join(headers_with_clubs, "match_id")
        .where("team_id IN (home_team_id, away_team_id)")
        .select(
            "match_id",
            "player_id",
            "minutes",
            *named_columns(
                share="IF(team_id = home_team_id, minutes, -minutes) / 90",
                margin="score_home - score_away",
            ),
            *named_columns(club="IF(team_id = home_team_id, home_club, away_club)"),
        )
    )
    eligible_matches = appearances.groupBy("match_id", "margin").agg(
        *named_columns(club="min(club)", contested="min(share) < 0 AND max(share) > 0")
    )
    eligible_matches = eligible_matches.where("contested").drop("contested")

    with ScratchSpace(headers.sparkSession, "plus-minus") as scratch:
        player_terms = skew_join(
            appearances, eligible_matches.select("match_id"), ["match_id"]
        ).selectExpr("*", "true AS is_player")
        intercept_terms = eligible_matches.select(
            "*", *named_columns(is_player="false", player_id="0L", share="1D")
        )
        design = scratch.keep_and_count(
            union_by_name([player_terms, intercept_terms]).withColumnRenamed(
                "share", "weight"
            )
        )
        playing_time = design.rows.groupBy(*_VARIABLE_KEY).agg(
            *named_columns(matches="count(*)", minutes="sum(minutes)")
        )
        playing_time = materialize(playing_time.where("is_player"), "players")
        regulars = playing_time.where(
            f"matches > {max(MIN_MATCHES_FOR_REGULAR, design.size // MAX_REGULARS)}"
        ).select(*_VARIABLE_KEY)
        if regulars.isEmpty():
            solution = _solve_ridge_regression(
                CountedDataFrame(with_columns(design.rows, spread="0D"), design.size),
                scratch,
                tolerance,
            )
        else:
            axes = broadcast(
                scratch.keep(
                    _compute_squad_principal_axes(
                        design.rows.join(broadcast(regulars), _VARIABLE_KEY)
                    )
                )
            )
            rotated_solution = _solve_ridge_regression(
                scratch.keep_and_count(_project_onto_axes(design.rows, axes)),
                scratch,
                tolerance,
            )
            solution = materialize(
                _project_from_axes(rotated_solution, axes), "ratings"
            )
    home_advantage = solution.where("NOT is_player").selectExpr("max(value)").scalar()
    ratings = playing_time.join(solution, _VARIABLE_KEY)
    return ratings.select(
        "player_id",
        "matches",
        "minutes",
        *named_columns(rating="value"),
        home_advantage.alias("home_advantage"),
    )


def _solve_ridge_regression(
    design: CountedDataFrame, scratch: ScratchSpace, tolerance: float
) -> DataFrame:
    """Solve the ridge regression and return each variable's coefficient as ``value``.

    Teammates are co-located, so an iteration shuffles one value per match side and per (player, club) pair rather
    than one per appearance. Clubs too large for one block are salted by match id across all blocks.
    """
    num_blocks = max(math.ceil(design.size / APPEARANCES_PER_LOT), 1)
    max_club_size = max(APPEARANCES_PER_LOT, design.size // MAX_LISTED_GROUPS)
    is_hot_key = (
        find_oversized_groups(design.rows, ["club"], max_club_size)
        if num_blocks > 1
        else None
    )
    block_expr = f"int(pmod(xxhash64(club, IF({is_hot_key or 'false'}, match_id, NULL)), {num_blocks}))"
    entries = CountedDataFrame(with_columns(design.rows, lot=block_expr), design.size)
    block_members = scratch.keep_and_count(
        entries.rows.select("lot", *_VARIABLE_KEY).distinct()
    )
    member_aliases = {"member_is_player": "is_player", "member_id": "player_id"}
    block_members = CountedDataFrame(
        with_columns(block_members.rows, **member_aliases, weight="1D"),
        block_members.size,
    )

    to_blocks = SparseMatrix(
        block_members, ["lot", *member_aliases], _VARIABLE_KEY, scratch
    )
    side_entries = CountedDataFrame(
        with_columns(entries.rows, side="lot"), entries.size
    )
    to_matches = SparseMatrix(
        side_entries,
        ["match_id", "side"],
        ["lot", *_VARIABLE_KEY],
        scratch,
        together="lot",
    )
    to_players = SparseMatrix(
        entries, _VARIABLE_KEY, ["lot", "match_id"], scratch, together="lot"
    )

    def apply_normal_matrix(ratings: DataFrame) -> DataFrame:
        partial_sums = to_matches.times(
            to_blocks.times(ratings).toDF("lot", *_VARIABLE_KEY, "value")
        )
        margins = partial_sums.groupBy("match_id").agg(
            *sum_columns("value"), *named_columns(lots="array(min(side), max(side))")
        )
        margins = margins.selectExpr(
            "explode(array_distinct(lots)) AS lot", "match_id", "value"
        )
        return to_players.times(margins).union(
            ratings.selectExpr(
                *_VARIABLE_KEY, f"IF(is_player, {RIDGE_PENALTY}, 0) * value"
            )
        )

    # Teammates are nearly collinear and mostly separated by the penalty, so it preconditions better than playing time.
    # Adding a tenth of the eigenvalue (`spread`) scales the regulars' axes into the same range as the other players.
    equation_columns = named_columns(
        diagonal=f"IF(is_player, {RIDGE_PENALTY} + max(spread) / 10, count(*))",
        constant="sum(weight * margin)",
    )
    with to_matches.iterating():
        return solve_linear(
            design.rows.groupBy(*_VARIABLE_KEY).agg(*equation_columns),
            _VARIABLE_KEY,
            apply_normal_matrix,
            tolerance,
        )


def _compute_squad_principal_axes(appearances: DataFrame) -> DataFrame:
    """Compute the principal axes of playing time in each squad of regulars, with each player's ``loading`` on them.

    The more matches teammates share, the more collinear they are and the slower the solver converges. These axes
    decorrelate them, and each is preconditioned by its eigenvalue (``spread``), so the iteration count no longer
    grows with the number of matches. A rotation preserves the L2 norm, so the penalty and the solution are
    unchanged. Each ``axis`` reuses one player's id as its key.
    """
    primary_clubs = last_row_per_key(
        appearances.groupBy("player_id", "club").count(), "player_id", ["count", "club"]
    )
    rank_expr = "row_number() OVER (PARTITION BY club ORDER BY count DESC, player_id)"
    squads = primary_clubs.select(
        "player_id",
        *named_columns(usual_club="club", squad=f"({rank_expr} - 1) DIV {SQUAD_SIZE}"),
    )
    squad_key = ["usual_club", "squad"]
    gram_entries = (
        appearances.join(broadcast(squads), "player_id")
        .groupBy(*squad_key, "match_id", "player_id")
        .agg(*sum_columns("weight"))
        .groupBy(*squad_key, "match_id")
        .agg(*named_columns(mates="collect_list(struct(player_id, weight))"))
        .selectExpr(*squad_key, "mates", "inline(mates)")
        .selectExpr(
            *squad_key, "player_id", "weight", "inline(mates) AS (mate_id, mate_weight)"
        )
        .groupBy(*squad_key, "player_id", "mate_id")
        .agg(*named_columns(product="sum(weight * mate_weight)"))
    )

    def eigendecompose(pairs: pa.Table) -> pa.Table:
        player_ids, row_indices = np.unique(
            pairs["player_id"].to_numpy(), return_inverse=True
        )
        gram = np.zeros((len(player_ids), len(player_ids)))
        gram[row_indices, np.searchsorted(player_ids, pairs["mate_id"].to_numpy())] = (
            pairs["product"].to_numpy()
        )
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        player_idx, axis_idx = np.indices(gram.shape).reshape(2, -1)
        axis_columns = {
            "loading": eigenvectors[player_idx, axis_idx],
            "spread": eigenvalues.clip(0)[axis_idx],
        }
        return pa.table(
            {
                "player_id": player_ids[player_idx],
                "axis": player_ids[axis_idx],
                **axis_columns,
            }
        )

    axes = gram_entries.groupBy(*squad_key).applyInArrow(
        eigendecompose, "player_id long, axis long, loading double, spread double"
    )
    return with_columns(axes, is_player="true")


def _project_onto_axes(design: DataFrame, axes: DataFrame) -> DataFrame:
    """Replace the regulars' entries in the design matrix with their projections onto the principal axes."""
    rotated = (
        design.join(axes, _VARIABLE_KEY)
        .groupBy("match_id", "margin", "club", "is_player", "axis", "spread")
        .agg(*named_columns(weight="sum(weight * loading)"))
        .withColumnRenamed("axis", "player_id")
    )
    unrotated = with_columns(design.join(axes, _VARIABLE_KEY, "left_anti"), spread="0D")
    return rotated.union(unrotated.select(*rotated.columns))


def _project_from_axes(solution: DataFrame, axes: DataFrame) -> DataFrame:
    """Convert the solution's principal-axis coefficients back to per-player coefficients."""
    terms = solution.withColumnRenamed("player_id", "axis").join(
        axes, ["is_player", "axis"], "left"
    )
    per_player = terms.groupBy(
        "is_player", *named_columns(player_id="coalesce(player_id, axis)")
    )
    return per_player.agg(*named_columns(value="sum(value * coalesce(loading, 1))"))
