"""Helpers for processing a task's rows in batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")


def batch_by_weight(
    items: Iterable[T], weight_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Group consecutive items into batches, yielding each as soon as its total weight reaches ``limit``."""
    batch, total_weight = [], 0
    for item in items:
        batch.append(item)
        total_weight += weight_fn(item)
        if total_weight >= limit:
            yield batch
            batch, total_weight = [], 0
    if batch:
        yield batch


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``sizes``."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It yields dicts of arrays or lists matching ``schema_ddl``."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for arrays in func(batches):
            yield from pa.table(arrays, schema=arrow_schema).to_batches()

    return df.mapInArrow(map_partition, schema)


def map_group_batches(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], dict],
    schema_ddl: str,
    lot_rows: int,
) -> DataFrame:
    """Apply ``func`` to batches of about ``lot_rows`` rows, sorted by the integer ``key``, without splitting groups.

    For millions of tiny groups this is far cheaper than one call per group. The caller must bound the group size.
    """

    def rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer = None
        for batch in batches:
            buffer = (
                pa.table(batch)
                if buffer is None
                else pa.concat_tables([buffer, pa.table(batch)])
            )
            keys = buffer[key].to_numpy()
            while len(keys) > lot_rows and keys[lot_rows - 1] != keys[-1]:
                split_idx = np.searchsorted(keys, keys[lot_rows - 1], side="right")
                yield buffer.slice(0, split_idx)
                buffer = buffer.slice(split_idx)
                keys = keys[split_idx:]
        if buffer:
            yield buffer

    sorted_df = df.repartition(key).sortWithinPartitions(key)
    return map_batches(
        sorted_df, lambda batches: map(func, rebatch(batches)), schema_ddl
    )
