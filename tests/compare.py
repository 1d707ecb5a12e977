"""Helpers for comparing results against expected rows and reference SQL queries."""

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from pitchledger.plans.sql import statement


def rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def get_sql_rows(folder: str, query_name: str) -> list[dict]:
    return run_sql(folder, statement(query_name)).to_pylist()


def assert_rows_equal(
    result: DataFrame | list[dict],
    expected: Iterable[dict],
    tolerance=1e-9,
    ordered=False,
) -> None:
    """Assert that the rows match, including duplicates. Floats use ``tolerance``; order only matters if ``ordered``."""
    actual_rows = rows(result) if isinstance(result, DataFrame) else result
    expected_rows = list(expected)
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row.keys() == expected_row.keys()
        mismatched_columns = [
            name
            for name in row
            if not _values_equal(row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n found  {row}\n wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_projected_rows_equal(result: DataFrame, expected: Iterable[dict]) -> None:
    """Like ``assert_rows_equal``, but project the expected rows onto the result's columns first."""
    assert_rows_equal(
        result, ({name: row[name] for name in result.columns} for row in expected)
    )


def assert_matches_sql(
    result: DataFrame, folder: str, query_name: str, ordered=False
) -> None:
    actual = result.toArrow()
    expected = run_sql(folder, statement(query_name))
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    assert_rows_equal(actual.to_pylist(), expected.to_pylist(), ordered=ordered)


def _values_equal(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_float_values = [repr(value) for value in values if not isinstance(value, float)]
    return non_float_values, [
        round(value, 6) for value in values if isinstance(value, float)
    ]
