"""Diff two versions of a keyed table using exact, null-safe comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pitchledger.functions.expressions import named_columns, sum_columns


def diff_rows(old: DataFrame, new: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return each changed key with its ``change`` type, ``changed_columns`` for updates, and any new values."""
    value_columns = sorted(set(new.columns) - set(key_columns))
    value_struct = f"struct({', '.join(value_columns)})"
    changed_names_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in value_columns
    )
    return (
        old.select(*key_columns, *named_columns(old=value_struct))
        .join(
            new.select(*key_columns, *named_columns(new=value_struct)),
            list(key_columns),
            "full",
        )
        .where("NOT old <=> new")
        .selectExpr(
            *key_columns,
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change",
            f"IF(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_names_sql})) AS changed_columns",
            "new.*",
        )
    )


def count_differences(
    stored: DataFrame, expected: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return one row with both row counts and the number of missing, extra, mismatched and duplicate keys in ``stored``."""
    columns = expected.columns
    combined = stored.selectExpr(*columns, "1L AS stored", "0L AS expected").union(
        expected.selectExpr("*", "0L", "1L")
    )
    row_versions = combined.groupBy(*columns).agg(*sum_columns("stored", "expected"))
    key_counts = row_versions.groupBy(*key_columns).agg(
        *sum_columns("stored", "expected"), *named_columns(versions="count(*)")
    )
    return key_counts.agg(
        *named_columns(
            stored_rows="coalesce(sum(stored), 0)",
            expected_rows="coalesce(sum(expected), 0)",
            missing_keys="count_if(stored = 0)",
            extra_keys="count_if(expected = 0)",
            differing_keys="count_if(stored > 0 AND expected > 0 AND versions > 1)",
            repeated_keys="count_if(stored > 1)",
        )
    )
