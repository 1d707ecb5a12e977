"""Column profiling: null counts, min/max values and approximate distinct counts."""

from pyspark.sql import DataFrame

from pitchledger.functions.expressions import named_columns, struct_expr
from pitchledger.schemas import DOUBLE, INT, LONG, STRING, struct

PROFILE_SCHEMA = struct(
    column_name=STRING,
    column_no=INT,
    data_type=STRING,
    n_rows=LONG,
    n_nulls=LONG,
    n_distinct=LONG,
    min_integer=LONG,
    max_integer=LONG,
    min_double=DOUBLE,
    max_double=DOUBLE,
    min_text=STRING,
    max_text=STRING,
)

# Suffix of the min/max fields populated for each data type.
_MIN_MAX_KIND_BY_TYPE = {
    "bigint": "integer",
    "boolean": "integer",
    "double": "double",
    "string": "text",
}
# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one ``PROFILE_SCHEMA`` row per column, computed in a single pass that shuffles one row per task.

    ``n_distinct`` is approximate and excludes nulls; all other statistics are exact. Booleans are treated as 0 and 1,
    and strings are ordered by code point. Min/max fields that do not apply to a column's type are null, and all of
    them are null if the column has no non-null values.
    """
    profiles = []
    for ordinal, (name, data_type) in enumerate(df.dtypes, 1):
        column = f"`{name}`"
        min_max_kind = _MIN_MAX_KIND_BY_TYPE[data_type]
        sketch = (
            f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {_SKETCH_BITS})"
        )
        stats = {
            "column_name": f"'{name}'",
            "column_no": ordinal,
            "data_type": f"'{data_type}'",
            "n_rows": "count(*)",
            "n_nulls": f"count(*) - count({column})",
            "n_distinct": f"least(hll_sketch_estimate({sketch}), count({column}))",
            f"min_{min_max_kind}": f"min({column})",
            f"max_{min_max_kind}": f"max({column})",
        }
        typed_stats = {
            f.name: f"CAST({stats.get(f.name, 'NULL')} AS {f.dataType.simpleString()})"
            for f in PROFILE_SCHEMA
        }
        profiles.append(struct_expr(**typed_stats))
    return df.agg(*named_columns(profiles=f"array({', '.join(profiles)})")).selectExpr(
        "inline(profiles)"
    )
