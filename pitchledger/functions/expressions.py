"""Helpers for building columns from SQL expression strings."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit


def named_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword, for ``select`` and ``agg``: ``named_columns(goals="sum(goals)")``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def literal_columns(**values: object) -> list[Column]:
    """Return one literal column per keyword."""
    return [lit(value).alias(name) for name, value in values.items()]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword. All expressions are evaluated against the input columns."""
    return rows.withColumns({name: expr(sql) for name, sql in expressions.items()})


def with_column_once(rows: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column through a generator, so that Spark cannot inline its expression into later filters."""
    return rows.selectExpr("*", f"explode(array({expression})) AS {name}")


def let_binding(name: str, value: str, expression: str) -> str:
    """Bind ``name`` to an expensive ``value`` within ``expression``, evaluating it once and only if reached."""
    return f"transform(array({value}), {name} -> {expression})[0]"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null, so that one aggregation can cover them all."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return named_columns(**{column: f"sum({column})" for column in columns})


def coalesce_to_zero(*columns: str) -> list[Column]:
    """Replace nulls with 0 in each column, such as counts after an outer join."""
    return named_columns(**{column: f"coalesce({column}, 0)" for column in columns})


def struct_expr(**fields: str) -> str:
    """Build a ``named_struct`` expression with the given fields."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
        + ")"
    )


def sql_string_list(values: Iterable[str]) -> str:
    """Format comma-separated SQL string literals. Values are not escaped, so pass only library constants, never data."""
    return ", ".join(f"'{value}'" for value in values)
