"""A sparse matrix that is bucketed once for repeated matrix-vector multiplication.

Entries are bucketed by column, so a multiplication shuffles the vector and never shuffles, sorts or broadcasts the
matrix. A column too large for one bucket is salted, and its vector value is replicated to every salt.
"""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from pitchledger.distributed.scratch import CountedDataFrame, ScratchSpace
from pitchledger.distributed.sizing import MAX_LISTED_GROUPS, find_oversized_groups
from pitchledger.session import with_settings
from pitchledger.sources.buckets import COLOCATED_JOIN_CONF, MAX_BUCKETS, BucketSpec

ENTRIES_PER_BUCKET = 500_000

# Salts are hashed into buckets, so an even distribution needs several salts per bucket.
_SALTS_PER_BUCKET = 8


class SparseMatrix:
    """A sparse matrix built from materialized ``entries``, each with ``row`` keys, ``column`` keys and a ``weight``.

    Row and column key names must not overlap. Duplicate entries are summed. The data lasts as long as ``scratch``.
    Columns with the same value of the key ``together`` are colocated in one bucket unless they would overflow it. If
    they also share their rows, partial products are summed map-side, regardless of the number of buckets.
    """

    def __init__(
        self,
        entries: CountedDataFrame,
        row: Sequence[str],
        column: Sequence[str],
        scratch: ScratchSpace,
        together: str | None = None,
    ):
        self._row, self._column = list(row), list(column)
        num_buckets = min(
            max(math.ceil(entries.size / ENTRIES_PER_BUCKET), 1), MAX_BUCKETS
        )
        self._buckets = BucketSpec(num_buckets, ["cell"])
        max_group_rows = max(ENTRIES_PER_BUCKET, entries.size // MAX_LISTED_GROUPS)
        group_keys = [together] if together else column
        oversized_filter = (
            find_oversized_groups(entries.rows, group_keys, max_group_rows)
            if entries.size > max_group_rows
            else None
        )
        hot_column_filter = (
            find_oversized_groups(
                entries.rows.where(oversized_filter), column, max_group_rows
            )
            if together and oversized_filter
            else oversized_filter
        )
        self._place = ", ".join(group_keys)
        if together and oversized_filter:
            self._place = f"IF({oversized_filter}, xxhash64({', '.join(column)}), xxhash64({together}))"
        self._salts = (
            f"IF({hot_column_filter}, {_SALTS_PER_BUCKET * num_buckets}, 1)"
            if hot_column_filter
            else "1"
        )

        salt_expr = f"int(pmod(xxhash64({', '.join(row)}), {self._salts}))"
        bucketed_df = self._arranged(
            entries.rows.select(*row, *column, "weight"), salt_expr
        )
        path = scratch.new_path()
        self._buckets.append(bucketed_df, path)
        self.entries = self._buckets.read(
            bucketed_df.sparkSession, bucketed_df.schema, path
        )

    def times(self, vector_df: DataFrame) -> DataFrame:
        """Multiply by a vector with one ``value`` per column key, returning partial products to sum by row key.

        The products are named ``value``. Columns missing from the vector or with a null in their key count as zero.
        """
        # Cast to the matrix's key types, because equal numbers of different types hash differently.
        key_exprs = (
            f"CAST({key} AS {self.entries.schema[key].dataType.simpleString()}) AS {key}"
            for key in self._column
        )
        salted_vector_df = self._arranged(
            vector_df.selectExpr(*key_exprs, "value"),
            f"explode(sequence(0, {self._salts} - 1))",
        )
        joined_df = self.entries.join(
            salted_vector_df.hint("shuffle_hash"), ["cell", "salt", *self._column]
        )
        return joined_df.selectExpr(*self._row, "weight * value AS value")

    def iterating(self) -> AbstractContextManager[None]:
        """Return a context manager for repeated multiplication, with one shuffle partition per bucket.

        Bucketing already handles partition sizes and skew. Adaptive execution would only replan each step after every
        shuffle, so it is disabled inside the block.
        """
        conf_overrides = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(self._buckets.count),
        }
        return with_settings(
            self.entries.sparkSession, COLOCATED_JOIN_CONF | conf_overrides
        )

    def _arranged(self, rows: DataFrame, salt_expr: str) -> DataFrame:
        salted_df = rows.selectExpr("*", f"{salt_expr} AS salt")
        return self._buckets.arrange(
            salted_df.selectExpr("*", f"xxhash64({self._place}, salt) AS cell")
        )
