"""Materialize intermediate results in the cluster's shared checkpoint directory, so they survive executor loss."""

import atexit
import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import Any, NamedTuple, Self

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from pitchledger.distributed.sizing import is_local
from pitchledger.sources.filesystem import TempFolder, generate_unique_name
from pitchledger.sources.parquet import read_parquet, write_parquet


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pitchledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{generate_unique_name(purpose)}"


class CountedDataFrame(NamedTuple):
    rows: DataFrame
    size: int


class ScratchSpace:
    """A temporary directory for one job's intermediate tables.

    It is deleted when its ``with`` block exits. Without one it lasts until process exit, since lazy results may read it.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = TempFolder(spark, get_checkpoint_dir(spark), purpose)
        atexit.register(self._discard_at_exit)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet, which truncates lineage and gives Spark size statistics for join planning."""
        return self.keep_and_measure(rows)[0]

    def keep_and_count(self, rows: DataFrame) -> CountedDataFrame:
        materialized_df, metrics = self.keep_and_measure(rows, size="count(*)")
        return CountedDataFrame(materialized_df, metrics["size"])

    def keep_and_measure(
        self, rows: DataFrame, **metric_exprs: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize ``rows`` like ``keep``, and also return the values of the given aggregate expressions."""
        path = self.new_path()
        metrics = write_parquet(rows, path, **metric_exprs)
        return read_parquet(self._spark, rows.schema, path), metrics

    def new_path(self) -> str:
        """Return a unique path in the scratch directory, for a table written with a custom layout."""
        return self._folder.path(generate_unique_name("step"))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error) -> None:
        atexit.unregister(self._discard_at_exit)
        self._folder.discard()

    def _discard_at_exit(self) -> None:
        """Delete the directory at process exit. It is left behind if the JVM has already shut down."""
        with suppress(Py4JError, ConnectionError):
            self._folder.discard()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize an intermediate table until process exit, so that lazy results can still read it."""
    return ScratchSpace(rows.sparkSession, purpose).keep(rows)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
