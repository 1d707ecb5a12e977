"""Replay a stored table through a streaming job to backfill the job's tables or test a change to it."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql.streaming import DataStreamWriter

from pitchledger.distributed.scratch import get_checkpoint_dir
from pitchledger.distributed.sizing import get_parallelism
from pitchledger.functions.expressions import named_columns, with_columns
from pitchledger.session import STATE_STORE_CONF, with_settings
from pitchledger.sources.filesystem import TempFolder

# Assigns events to batches: first half, second half, and anything later.
MATCH_PERIOD_BATCH_EXPR = "least(minute DIV 45, 2)"
# A stateful task holds state for every key it receives, so larger inputs get more partitions instead of larger ones.
ROWS_PER_PARTITION = 1_000_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# One open writer per batch avoids a sort. A task only falls back to sorting if it sees more batches than this limit.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
# Each open file buffers one row group.
_ROW_GROUP_OPTIONS = {"parquet.block.size": str(16 * 2**20)}
# The job stops after every batch, so tasks write full state snapshots to resume without replaying a changelog.
# They also unload state on commit; otherwise idle partitions would fill the write buffer shared with active ones.
_STATE_SNAPSHOT_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def replay(
    df: DataFrame, batch_expr: str, job: Callable[[DataFrame], DataStreamWriter]
) -> None:
    """Stream ``df`` to a job through a file source, in ascending order of the integer SQL expression ``batch_expr``.

    Each batch is delivered in full. The job then starts, processes the available data and stops, as it would under a
    scheduler, so every batch after the first resumes from the job's checkpoint.
    """
    spark = df.sparkSession
    observation = Observation()
    # A stream's shuffle partition count is fixed at first start, and each partition writes files in every batch.
    min_partitions = min(
        get_parallelism(df), int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    )
    with TempFolder(spark, get_checkpoint_dir(spark), "feed") as staging_dir:
        with with_settings(spark, _CONCURRENT_WRITERS_CONF):
            batched_df = with_columns(df, increment=batch_expr).observe(
                observation, *named_columns(rows="count(*)")
            )
            batched_df.write.options(**_ROW_GROUP_OPTIONS).partitionBy(
                "increment"
            ).parquet(staging_dir.path("waiting"))
        num_partitions = max(
            min_partitions, math.ceil(observation.get["rows"] / ROWS_PER_PARTITION)
        )
        batch_ids = [
            int(name.partition("=")[2])
            for name in staging_dir.names("waiting")
            if name.startswith("increment=")
        ]
        for batch_id in sorted(batch_ids):
            staging_dir.move(f"waiting/increment={batch_id}", f"arrived/{batch_id}")
            stream = spark.readStream.schema(df.schema).parquet(
                staging_dir.path("arrived"), recursiveFileLookup=True
            )
            with with_settings(
                spark,
                {
                    **STATE_STORE_CONF,
                    **_STATE_SNAPSHOT_CONF,
                    _SHUFFLE_PARTITIONS_KEY: str(num_partitions),
                },
            ):
                query = job(stream).trigger(availableNow=True).start()
            query.awaitTermination()


def build_arrival_batch_expr(exports: DataFrame, num_batches: int = 3) -> str:
    """Build a SQL expression that splits exports into roughly equal batches, ordered by ``received_at``."""
    arrival_expr = "unix_seconds(received_at)"
    probabilities = [i / num_batches for i in range(1, num_batches)]
    bounds = exports.selectExpr(f"{arrival_expr} AS arrival").approxQuantile(
        "arrival", probabilities, 0.01
    )
    return " + ".join(["0", *(f"int({arrival_expr} > {bound}D)" for bound in bounds)])
