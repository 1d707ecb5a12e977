"""Extract additional JSON keys from match files into typed columns of the match tables.

Type checks are as strict as in validation, but an extra field never causes a match to be rejected: missing values,
values of the wrong type and empty strings all become null. Keys are matched exactly, and for duplicate keys the
last value wins.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from pitchledger import schemas
from pitchledger.functions.checks import variant_type
from pitchledger.functions.expressions import struct_expr, with_columns
from pitchledger.operators.documents import document_field_sql, with_document
from pitchledger.schemas import EXTRAS_COLUMN

SUPPORTED_TYPES = {
    "bigint": schemas.LONG,
    "double": schemas.DOUBLE,
    "string": schemas.STRING,
    "boolean": schemas.BOOLEAN,
}

# The variant types accepted for each column type.
_ACCEPTED_VARIANT_TYPES = {
    "bigint": "'BIGINT'",
    "double": "'BIGINT', 'DECIMAL', 'DOUBLE'",
    "string": "'STRING'",
    "boolean": "'BOOLEAN'",
}
_TABLE_SCHEMAS = {
    "matches": schemas.HEADERS,
    "players": schemas.ROSTERS,
    "events": schemas.EVENTS,
}
_ELEMENT_SCHEMAS = {"players": schemas.PLAYER, "events": schemas.EVENT}
# Season-partitioned copies add these columns to every table.
_RESERVED_COLUMNS = ("competition", "season", "competition_folder", "season_folder")


class BadFieldError(ValueError):
    """Raised when an extra field definition is invalid or conflicts with an existing one."""


@dataclass(frozen=True)
class ExtraField:
    """An extra column ``name`` in ``table``, read from a dotted JSON ``path`` that defaults to ``name``.

    The path is relative to the document root for ``matches``, and to each array element for ``players`` and ``events``.
    """

    table: str
    name: str
    type: str
    path: str = ""

    def __post_init__(self):
        object.__setattr__(self, "path", self.path or self.name)
        if self.table not in _TABLE_SCHEMAS or self.type not in SUPPORTED_TYPES:
            raise BadFieldError(
                f"a field needs a table of {', '.join(_TABLE_SCHEMAS)} and a type of {', '.join(SUPPORTED_TYPES)}"
            )
        if not re.fullmatch("[a-z][a-z0-9_]*", self.name) or self.name in (
            *_TABLE_SCHEMAS[self.table].names,
            *_RESERVED_COLUMNS,
        ):
            raise BadFieldError(
                f"{self.name!r} is not a free column name in lower case"
            )
        if not all(re.fullmatch(r"[\w -]+", key) for key in self.path.split(".")):
            raise BadFieldError(f"{self.path!r} is not a dotted path of plain keys")

    @classmethod
    def parse(cls, spec: str) -> Self:
        """Parse a field spec of the form ``table.name:type`` or ``table.name:type=path``."""
        if not (spec_match := re.fullmatch(r"(\w+)\.(\w+):(\w+)(?:=(.+))?", spec)):
            raise BadFieldError(
                f"{spec!r} is not of the form table.column:type or table.column:type=path"
            )
        return cls(*spec_match.groups(""))


def merge_extra_fields(
    existing: Iterable[ExtraField], new: Iterable[ExtraField]
) -> list[ExtraField]:
    """Append the new fields to the existing ones, skipping duplicates. A column's type and path cannot change."""
    fields_by_column = {}
    for field in (*existing, *new):
        if fields_by_column.setdefault((field.table, field.name), field) != field:
            raise BadFieldError(
                f"{field.table}.{field.name} exists already, with another type or path"
            )
    return list(fields_by_column.values())


def with_extra_fields(
    matches: DataFrame, fields: Sequence[ExtraField], field_count_sql: str | None = None
) -> DataFrame:
    """Extract the fields from the ``content`` of validated matches into ``EXTRAS_COLUMN`` of each match, player and event.

    The optional ``field_count_sql`` expression gives the number of leading fields to read per row; the rest stay null.
    """
    if not fields:
        return matches
    exprs_by_table = {table: {} for table in _TABLE_SCHEMAS}
    for index, field in enumerate(fields):
        raw_value = (
            f"try_variant_get(sent, '$.{field.path}')"
            if field.table in _ELEMENT_SCHEMAS
            else document_field_sql(field.path)
        )
        exprs_by_table[field.table][
            field.name
        ] = f"IF({index} < {field_count_sql or len(fields)}, {_strict_cast_sql(raw_value, field.type)}, NULL)"

    columns = (
        {EXTRAS_COLUMN: struct_expr(**exprs_by_table["matches"])}
        if exprs_by_table["matches"]
        else {}
    )
    for table, element_schema in _ELEMENT_SCHEMAS.items():
        if exprs_by_table[table]:
            extended_struct = struct_expr(
                **{name: f"known.{name}" for name in element_schema.names},
                **{EXTRAS_COLUMN: struct_expr(**exprs_by_table[table])},
            )
            columns[table] = (
                f"zip_with({table}, {document_field_sql(table, 'array<variant>')}, (known, sent) -> {extended_struct})"
            )
    return with_columns(with_document(matches, wanted="fault IS NULL"), **columns).drop(
        "document"
    )


def pack_extras(df: DataFrame, fields: Sequence[ExtraField]) -> DataFrame:
    """Move one table's extra field columns into the ``EXTRAS_COLUMN`` struct."""
    columns = {field.name: f"`{field.name}`" for field in fields}
    return (
        with_columns(df, **{EXTRAS_COLUMN: struct_expr(**columns)}).drop(*columns)
        if fields
        else df
    )


def unpack_extras(df: DataFrame, fields: Sequence[ExtraField]) -> DataFrame:
    """Expose one table's extra fields as top-level columns.

    Values come from ``EXTRAS_COLUMN`` if present. Otherwise, existing columns are kept and missing ones are null.
    """
    if EXTRAS_COLUMN in df.columns:
        return with_columns(
            df, **{field.name: f"{EXTRAS_COLUMN}.`{field.name}`" for field in fields}
        )
    missing_columns = {
        field.name: "NULL" for field in fields if field.name not in df.columns
    }
    return with_columns(df, **missing_columns) if missing_columns else df


def _strict_cast_sql(variant: str, sql_type: str) -> str:
    type_matches = f"substring_index({variant_type(variant)}, '(', 1) IN ({_ACCEPTED_VARIANT_TYPES[sql_type]})"
    cast_sql = f"IF({type_matches}, try_cast({variant} AS {sql_type}), NULL)"
    return f"nullif({cast_sql}, '')" if sql_type == "string" else cast_sql
