"""Check that replay splits a table into micro-batches without memory use growing with the rows per task."""

import pytest
from pyspark.sql import DataFrameWriter

from pitchledger.streaming.replay import replay


def test_partitions_rows_into_micro_batches_without_sorting(
    spark, tmp_path, monkeypatch
):
    plans = []
    batches = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        # A write does not expose its plan, so EXPLAIN an equivalent SQL insert under the active session config.
        spark.sql(
            f"CREATE TABLE dealt (id long, part long) USING parquet PARTITIONED BY (part) LOCATION '{tmp_path}'"
        )
        plans.append(
            spark.sql(
                "EXPLAIN INSERT INTO dealt SELECT id, id % 3 FROM range(300)"
            ).first()[0]
        )
        spark.sql("DROP TABLE dealt")
        original_write(writer, path)

    def record_batch(batch_df, batch_id):
        batches.append(sorted(row.id for row in batch_df.collect()))

    def build_writer(stream_df):
        return stream_df.writeStream.option(
            "checkpointLocation", str(tmp_path / "checkpoint")
        ).foreachBatch(record_batch)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    replay(spark.range(300, numPartitions=1), "id % 3", build_writer)
    assert batches == [list(range(start, 300, 3)) for start in range(3)]
    (plan,) = plans
    assert "WriteFiles" in plan and "Sort" not in plan


@pytest.mark.parametrize(("size", "tasks"), [(1_000, 8), (12_000_000, 12)])
def test_state_partition_count_scales_with_input_size(spark, tmp_path, size, tasks):
    batch_stats = []

    def record_batch(batch_df, batch_id):
        batch_stats.append(batch_df.selectExpr("sum(count)", "max(task) + 1").first())

    def build_writer(stream_df):
        counts_df = (
            stream_df.groupBy("key")
            .count()
            .selectExpr("count", "spark_partition_id() AS task")
        )
        return (
            counts_df.writeStream.outputMode("update")
            .option("checkpointLocation", str(tmp_path))
            .foreachBatch(record_batch)
        )

    replay(spark.range(size).selectExpr("id % 1000 AS key"), "0", build_writer)
    assert batch_stats == [(size, tasks)]
