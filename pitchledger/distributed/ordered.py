"""Skew-resistant window functions for data where one group holds a large share of the rows.

Spark evaluates each window partition in a single task. That is fine for a typical match or player, but one
placeholder id can account for a third of a table. Rows in such oversized groups are numbered by a distributed
sort and split into equal-sized slices. Each slice is its own window partition, which either includes a few
overlapping rows from adjacent slices or is offset by the totals of the preceding slices.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, struct

from pitchledger.distributed.scratch import CountedDataFrame, ScratchSpace, materialize
from pitchledger.distributed.sizing import find_oversized_groups, get_parallelism
from pitchledger.distributed.skew import skew_join
from pitchledger.functions.expressions import named_columns, with_columns

# Session config key for the maximum group size that a window evaluates in a single task.
MAX_WINDOW_ROWS_KEY = "spark.pitchledger.maxWindowRows"
DEFAULT_MAX_WINDOW_ROWS = 100_000

# Using several slices per task evens out imbalance from hash partitioning.
_SLICES_PER_TASK = 8
# monotonically_increasing_id() stores the row index in this many low bits, with the partition id above them.
_ROW_BITS = 33
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows in ascending order. Chain ``with_`` methods to add columns, then read the result from ``rows``."""

    keys: Sequence[str]
    order: Sequence[str]
    small: DataFrame
    large: DataFrame | None = None
    slice_rows: int = 0

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_by: DataFrame | None = None,
    ) -> Self:
        """Detect oversized groups and assign row numbers to their rows.

        ``sized_by`` is a DataFrame that is cheaper to count than ``rows`` and has at least as many rows per group.
        """
        is_oversized = _oversized_group_predicate(
            rows if sized_by is None else sized_by, keys
        )
        if is_oversized is None:
            return cls(keys, order, rows)
        large, row_count = _add_row_numbers(rows.where(is_oversized), [*keys, *order])
        slice_rows = row_count // (_SLICES_PER_TASK * get_parallelism(rows)) + 1
        return cls(keys, order, rows.where(f"NOT ({is_oversized})"), large, slice_rows)

    def with_adjacent(self, **expressions: str) -> Self:
        """Add values from the previous or next row, such as ``next_x="lead(x)"``."""
        return self._with_nearby(1, "", expressions)

    def with_trailing(self, length: int, **aggregates: str) -> Self:
        """Add rolling aggregates over ``length`` rows ending at the current row, such as ``form="sum(goals)"``."""
        return self._with_nearby(
            length - 1,
            f"ROWS BETWEEN {length - 1} PRECEDING AND CURRENT ROW",
            aggregates,
        )

    def with_running_totals(self, **values: str) -> Self:
        """Add cumulative sums of non-null values; ``number="1"`` gives row numbers."""
        totals = {name: f"sum({value})" for name, value in values.items()}
        small = _with_window_columns(
            self.small, totals, _over_clause(self.keys, self.order, _CUMULATIVE_FRAME)
        )
        if self.large is None:
            return replace(self, small=small)

        slice_keys = ["_group", "_slice"]
        sliced = with_columns(
            self.large,
            _group=f"struct({', '.join(self.keys)})",
            _slice=self._slice_of("_row"),
        )
        preceding_window = _over_clause(["_group"], ["_slice"], _PRECEDING_FRAME)
        offset_exprs = {
            f"_carry_{name}": f"coalesce(sum({name}) {preceding_window}, 0)"
            for name in values
        }
        offsets = (
            sliced.groupBy(*slice_keys)
            .agg(*named_columns(**totals))
            .select(*slice_keys, *named_columns(**offset_exprs))
        )
        local_totals = _with_window_columns(
            sliced, totals, _over_clause(slice_keys, ["_row"], _CUMULATIVE_FRAME)
        ).join(offsets, slice_keys)
        large = with_columns(
            local_totals, **{name: f"{name} + _carry_{name}" for name in values}
        )
        return replace(self, small=small, large=large.drop(*slice_keys, *offset_exprs))

    @property
    def rows(self) -> DataFrame:
        return (
            self.small
            if self.large is None
            else self.small.unionByName(self.large.drop("_row"))
        )

    def _with_nearby(
        self, max_offset: int, frame: str, expressions: dict[str, str]
    ) -> Self:
        """Add window expressions that look at most ``max_offset`` rows away.

        Each row is replicated to every other slice within that range, and the copies are dropped after evaluation.
        """
        small = _with_window_columns(
            self.small, expressions, _over_clause(self.keys, self.order, frame)
        )
        if self.large is None:
            return replace(self, small=small)

        first_slice = self._slice_of(f"_row - {max_offset}")
        last_slice = self._slice_of(f"_row + {max_offset}")
        replicated = self.large.selectExpr(
            "*", f"explode(sequence({first_slice}, {last_slice})) AS _slice"
        )
        windowed = _with_window_columns(
            replicated,
            expressions,
            _over_clause(["_slice", *self.keys], ["_row"], frame),
        )
        return replace(
            self,
            small=small,
            large=windowed.where(f"_slice = {self._slice_of('_row')}").drop("_slice"),
        )

    def _slice_of(self, row_number: str) -> str:
        return f"({row_number}) DIV {self.slice_rows}"


def with_group_ranks(
    rows: DataFrame,
    keys: Sequence[str],
    sized_by: DataFrame | None = None,
    **values: str,
) -> DataFrame:
    """Add ``group_size`` and, per keyword, a zero-based rank: the number of rows in the group with a smaller value.

    Values must not be null. See ``OrderedGroups.of`` for ``sized_by``.
    """
    rank_exprs = {
        name: f"CAST(rank() {_over_clause(keys, [value])} - 1 AS BIGINT)"
        for name, value in values.items()
    }
    window_columns = named_columns(
        group_size=f"count(*) OVER (PARTITION BY {', '.join(keys)})", **rank_exprs
    )
    is_oversized = _oversized_group_predicate(
        rows if sized_by is None else sized_by, keys
    )
    if is_oversized is None:
        return rows.select("*", *window_columns)

    rows = materialize(rows, "standing")
    is_oversized = _oversized_group_predicate(rows, keys)
    if is_oversized is None:
        return rows.select("*", *window_columns)

    large = rows.where(is_oversized).withColumn("_keys", struct(*keys))
    ranked = skew_join(
        large,
        large.groupBy("_keys").agg(*named_columns(group_size="count(*)")),
        ["_keys"],
    )
    for name, value in values.items():
        value_counts = large.groupBy("_keys", *named_columns(_value=value)).count()
        running_counts = (
            OrderedGroups.of(value_counts, ["_keys"], ["_value"])
            .with_running_totals(_up_to="count")
            .rows
        )
        value_ranks = running_counts.select(
            "_keys", "_value", *named_columns(**{name: "_up_to - count"})
        )
        ranked = skew_join(
            with_columns(ranked, _value=value), value_ranks, ["_keys", "_value"]
        ).drop("_value")
    return (
        rows.where(f"NOT ({is_oversized})")
        .select("*", *window_columns)
        .unionByName(ranked.drop("_keys"))
    )


def _oversized_group_predicate(rows: DataFrame, keys: Sequence[str]) -> str | None:
    limit = int(
        rows.sparkSession.conf.get(MAX_WINDOW_ROWS_KEY, str(DEFAULT_MAX_WINDOW_ROWS))
    )
    return find_oversized_groups(rows, keys, limit)


def _add_row_numbers(rows: DataFrame, order: Sequence[str]) -> CountedDataFrame:
    """Add ``_row``, a zero-based global row number. The ``_copy`` tiebreaker spreads equal rows across partitions.

    Generated ids and range boundaries are non-deterministic on recomputation, so both are materialized before use.
    """
    with ScratchSpace(rows.sparkSession, "copies") as scratch:
        with_ids = scratch.keep(rows.withColumn("_copy", monotonically_increasing_id()))
        sorted_df = with_ids.repartitionByRange(
            get_parallelism(rows), *order, "_copy"
        ).sortWithinPartitions(*order)
        numbered = materialize(
            sorted_df.drop("_copy").withColumn("_row", monotonically_increasing_id()),
            "numbered",
        )
    partition_id_sql = f"int(shiftright(_row, {_ROW_BITS}))"
    partition_sizes = dict(numbered.groupBy(expr(partition_id_sql)).count().collect())
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(get_parallelism(rows))), initial=0
        )
    )
    row_number_sql = f"array({', '.join(map(str, offsets))})[{partition_id_sql}] + _row % {2**_ROW_BITS}"
    return CountedDataFrame(with_columns(numbered, _row=row_number_sql), offsets[-1])


def _over_clause(
    partition_by: Sequence[str], order: Sequence[str], frame: str = ""
) -> str:
    return f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order)} {frame})"


def _with_window_columns(
    rows: DataFrame, expressions: dict[str, str], over_clause: str
) -> DataFrame:
    return rows.select(
        "*",
        *named_columns(
            **{name: f"{sql} {over_clause}" for name, sql in expressions.items()}
        ),
    )
