"""Parse file content as exactly one strict UTF-8 JSON value, into either a typed struct or a variant.

Spark's parsers stop after the first value and ignore the rest. To detect trailing text, the content is parsed as
the middle element of an array, between two sentinels (``seal``) holding its own hash, which it cannot contain.
For duplicate keys, the last value wins. Variants need a session config for that at execution time, so it is enabled
here. Jobs that execute their own plans do so inside ``json_parsing_context``, which restores the caller's config.
"""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitchledger.functions.checks import variant_type
from pitchledger.functions.expressions import with_column_once, with_columns
from pitchledger.schemas import VARIANT, struct
from pitchledger.session import with_settings

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_CONTENT_HASH = "xxhash64(content)"
_WRAPPED_CONTENT = f"""
    concat('{{"list":[{{"seal":', {_CONTENT_HASH}, '}},', try_validate_utf8(string(content)), ',{{"seal":', {_CONTENT_HASH}, '}}]}}')
"""
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'misfit')"


def json_parsing_context(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that configures the session for document parsing and restores it on exit."""
    return with_settings(spark, {_ALLOW_DUPLICATE_KEYS_CONF: "true"})


def with_typed_document(
    files: DataFrame, column_name: str, schema: StructType
) -> DataFrame:
    """Parse ``content`` into a struct column, which is null unless the content is an object conforming to ``schema``.

    This is the fast path for reading a file. Keys that are not in the schema are syntax-checked and skipped.
    """
    wrapper_schema = (
        f"list array<struct<{schema.toDDL()}, seal variant>>, misfit string"
    )
    sentinels_match = " AND ".join(
        f"try_cast(get(parsed.list, {index}).seal AS BIGINT) = {_CONTENT_HASH}"
        for index in (0, 2)
    )
    document_sql = f"""
        transform(array(from_json({_WRAPPED_CONTENT}, '{wrapper_schema}', {_STRICT_JSON_OPTIONS})),
                  parsed -> IF(parsed.misfit IS NULL AND {sentinels_match}, parsed.list[1], NULL))[0]
    """
    return with_column_once(_allow_duplicate_keys(files), column_name, document_sql)


def with_document(files: DataFrame, wanted: str = "true") -> DataFrame:
    """Parse ``content`` as any JSON value into a variant column ``document``, to be read with ``document_field_sql``.

    The column is null if the content is malformed or the row does not satisfy the SQL predicate ``wanted``.
    """
    sentinels_match = " AND ".join(
        f"try_variant_get(parsed, '$.list[{index}].seal', 'bigint') = {_CONTENT_HASH}"
        for index in (0, 2)
    )
    document_sql = f"IF({wanted}, get(filter(array(try_parse_json({_WRAPPED_CONTENT})), parsed -> {sentinels_match}), 0), NULL)"
    return with_column_once(_allow_duplicate_keys(files), "document", document_sql)


def document_field_sql(path: str, sql_type: str = "variant") -> str:
    """Return SQL for the value at a dotted path in ``document``; null if it is missing or cannot be cast."""
    return f"try_variant_get(document, '$.list[1]{'.' if path else ''}{path}', '{sql_type}')"


def with_claimed_match_id(files: DataFrame) -> DataFrame:
    """Add ``claim``, the match id declared in the file.

    This is intentionally more lenient than validation. A correction with ``"match_id": "7"`` must be reported as
    a failed version of match 7, rather than being ignored while the outdated original keeps loading.
    """
    match_id = "_head.match_id"
    claim_sql = rf"""
        CASE WHEN {variant_type(match_id)} = 'STRING'
             THEN try_cast(regexp_extract(string({match_id}), r'(?U)\A\s*([+-]?[0-9]+)\s*\z') AS BIGINT)
             WHEN {variant_type(match_id)} != 'DOUBLE' OR double({match_id}) < pow(2, 63)
             THEN try_cast({match_id} AS BIGINT)
        END AS claim
    """
    return with_typed_document(files, "_head", struct(match_id=VARIANT)).selectExpr(
        *files.columns, claim_sql
    )


def with_fingerprint(files: DataFrame) -> DataFrame:
    """Add the ``size_bytes`` and ``sha256`` of ``content``. The fingerprint ignores modification times."""
    return with_columns(
        files, size_bytes="bigint(octet_length(content))", sha256="sha2(content, 256)"
    )


def _allow_duplicate_keys(files: DataFrame) -> DataFrame:
    files.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    return files
