"""Tables partitioned by competition and season, so that reading one season prunes all other partitions.

Raw values are not used as folder names: values that differ only in case or whitespace would collide on some file
systems, long ones would exceed name limits, and Spark would infer a season like "2024" as a number. Each partition
value is a readable prefix plus a hash, and the original value is kept in the rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_replace, sha2, substring
from pyspark.sql.types import StructType

from pitchledger import schemas
from pitchledger.sources.filesystem import without_wildcards

_PARTITION_COLUMNS = {"competition": "competition_folder", "season": "season_folder"}


def write_by_season(
    df: DataFrame, headers: DataFrame, folder: str, order: Sequence[str]
) -> DataFrame:
    """Write rows as a few large files partitioned by their match's competition and season, and read them back.

    Rows without a header go to the null partition. Rows are range-partitioned evenly across tasks and sorted by
    ``order``, so a large season is split across files and a small one stays in a single file.
    """
    partition_exprs = {
        column: _encode_partition_value(col(source))
        for source, column in _PARTITION_COLUMNS.items()
    }
    if _PARTITION_COLUMNS.keys() <= set(df.columns):
        keyed_df = df.withColumns(partition_exprs)
    else:
        keyed_df = df.join(
            headers.select("match_id", *_PARTITION_COLUMNS).withColumns(
                partition_exprs
            ),
            "match_id",
            "left",
        )
    sorted_df = keyed_df.repartitionByRange(
        *partition_exprs, *order
    ).sortWithinPartitions(*partition_exprs, *order)
    sorted_df.write.partitionBy(*partition_exprs).parquet(folder, compression="zstd")
    return read_by_season(
        df.sparkSession, folder, keyed_df.drop(*partition_exprs).schema
    )


def read_by_season(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    competition: str | None = None,
    season: str | None = None,
) -> DataFrame:
    """Read a table written by ``write_by_season``, optionally pruning partitions by competition, season or both."""
    partitioned_schema = schemas.struct(
        schema, **dict.fromkeys(_PARTITION_COLUMNS.values(), schemas.STRING)
    )
    df = spark.read.schema(partitioned_schema).parquet(without_wildcards(folder))
    for column, value in zip(_PARTITION_COLUMNS.values(), (competition, season)):
        if value is not None:
            df = df.where(col(column) == _encode_partition_value(lit(value)))
    return df.select(*schema.names)


def _encode_partition_value(value: Column) -> Column:
    prefix = substring(regexp_replace(value, "[^A-Za-z0-9]+", "-"), 1, 40)
    return concat(prefix, lit("_"), substring(sha2(value, 256), 1, 16))
