"""Conjugate gradient solver with a diagonal preconditioner for sparse symmetric positive definite systems.

The unknowns are stored as DataFrame rows regardless of system size. The variant from Chronopoulos and Gear, "s-Step
Iterative Methods for Symmetric Linear Systems" (1989), needs one matrix-vector product and one synchronization point
per iteration. Each iteration is therefore a single write to shared storage, with dot products computed during it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from pitchledger.distributed.scratch import ScratchSpace, materialize
from pitchledger.functions.expressions import sum_columns

MAX_ITERATIONS = 10_000

_STATE_COLUMNS = ("diagonal", "value", "residual", "direction", "bend", "image")


def solve_linear(
    equations: DataFrame,
    keys: Sequence[str],
    matvec: Callable[[DataFrame], DataFrame],
    tolerance: float = 1e-10,
) -> DataFrame:
    """Solve for the ``value`` of every unknown, iterating until no absolute residual exceeds ``tolerance``.

    ``equations`` has the key columns ``keys``, the right-hand side ``constant`` and the preconditioner's positive
    ``diagonal``. The latter is usually the matrix diagonal and affects only the number of iterations.
    ``matvec`` maps a DataFrame of keys and ``value`` to rows of keys and terms, which sum per key to the
    matrix-vector product. Independent systems are solved together as one.
    """
    with ScratchSpace(equations.sparkSession, "linear") as scratch:
        init_exprs = {
            **dict.fromkeys(_STATE_COLUMNS, "0D"),
            "diagonal": "double(diagonal)",
            "residual": "double(constant)",
        }
        state = scratch.keep(
            equations.selectExpr(
                *keys, *(f"{sql} AS {name}" for name, sql in init_exprs.items())
            )
        )
        residual_dot = curvature = None
        for _ in range(MAX_ITERATIONS):
            terms = matvec(
                state.selectExpr(*keys, "residual / diagonal AS value")
            ).toDF(*keys, "image")
            terms = terms.selectExpr(
                *keys, *["0D"] * (len(_STATE_COLUMNS) - 1), "image"
            )
            state, metrics = scratch.keep_and_measure(
                state.union(terms).groupBy(*keys).agg(*sum_columns(*_STATE_COLUMNS)),
                error="coalesce(max(abs(residual)), 0)",
                energy="sum(residual * residual / diagonal)",
                curvature="sum(image * residual / diagonal)",
            )
            if metrics["error"] <= tolerance:
                return materialize(state.select(*keys, "value"), "solution")
            beta = metrics["energy"] / residual_dot if residual_dot else 0.0
            residual_dot, curvature = metrics["energy"], metrics[
                "curvature"
            ] - beta**2 * (curvature or 0)
            state = _update_state(state, keys, beta, residual_dot / curvature)
    raise ArithmeticError(f"no solution after {MAX_ITERATIONS} steps")


def _update_state(
    state: DataFrame, keys: Sequence[str], beta: float, alpha: float
) -> DataFrame:
    """Take a step of size ``alpha`` along the next search ``direction``, whose matrix-vector product is ``bend``."""
    # Scalar literals are inlined by codegen, forcing a recompile every iteration. An array lookup passes them as data.
    beta_sql, alpha_sql = (
        f"array({scalar!r}D)[int(isnull(diagonal))]" for scalar in (beta, alpha)
    )
    direction_sql = f"(residual / diagonal + {beta_sql} * direction)"
    product_sql = f"(image + {beta_sql} * bend)"
    return state.selectExpr(
        *keys,
        "diagonal",
        f"value + {alpha_sql} * {direction_sql} AS value",
        f"residual - {alpha_sql} * {product_sql} AS residual",
        f"{direction_sql} AS direction",
        f"{product_sql} AS bend",
        "0D AS image",
    )
