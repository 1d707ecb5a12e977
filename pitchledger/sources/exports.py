"""Lossless export of results as CSV for spreadsheets and as JSON Lines for websites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitchledger.sources.filesystem import without_wildcards

# Follow RFC 4180. Spark's defaults would escape quotes with backslashes and trim leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write CSV files with header rows to a new folder. Nulls are written as empty fields."""
    rows.write.options(**_CSV_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``, failing if a file's header does not match the schema."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(without_wildcards(folder))


def write_json(rows: DataFrame, folder: str) -> None:
    """Write JSON Lines files to a new folder, including null fields explicitly."""
    rows.write.json(folder, encoding="UTF-8", ignoreNullFields=False)


def read_json(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_json``, adding ``n_keys`` to distinguish explicit nulls from missing keys."""
    parsed_df = spark.read.text(without_wildcards(folder), lineSep="\n").selectExpr(
        f"from_json(value, '{schema.simpleString()}', map('mode', 'FAILFAST')) AS object",
        "size(json_object_keys(value)) AS n_keys",
    )
    return parsed_df.select("object.*", "n_keys")
