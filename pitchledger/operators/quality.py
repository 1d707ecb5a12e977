"""Data quality checks on the supplier's feed: match warnings, validation fault summaries and schema drift."""

from pyspark.sql import DataFrame

from pitchledger import schemas
from pitchledger.functions.events import KNOWN_POSITIONS
from pitchledger.functions.expressions import (
    with_column_once,
    named_columns,
    sql_string_list,
)
from pitchledger.operators.documents import document_field_sql

MAX_LISTED_ORPHANS = 10

# Expected schema of each object in a document, which defines its allowed keys.
_OBJECT_SCHEMAS = {
    "root": schemas.MATCH,
    "home_team": schemas.TEAM,
    "away_team": schemas.TEAM,
    "score": schemas.SCORE,
}
_ELEMENT_SCHEMAS = {"players": schemas.PLAYER, "events": schemas.EVENT}
_DELIVERY_RANGE_AGGREGATES = {
    "first_delivery": "min(delivery)",
    "last_delivery": "max(delivery)",
}


def find_match_warnings(matches: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return ``passthrough_columns``, ``match_id``, ``code`` and ``detail`` for each warning on nested match records."""
    return explode_warnings(with_warnings(matches), *passthrough_columns)


def explode_warnings(matches: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode the output of ``with_warnings`` into one row per triggered warning."""
    return matches.selectExpr(
        *passthrough_columns, "match_id", "explode(warnings) AS (code, detail)"
    ).where("detail IS NOT NULL")


def with_warnings(matches: DataFrame) -> DataFrame:
    """Add ``warnings``, a map from warning code to detail message. The detail is null if the match passes that check.

    Each match is checked independently, so this works in batch or streaming and needs no shuffle.
    """

    def goal_count_sql(side: str) -> str:
        return f"size(filter(events, e -> e.type = 'shot' AND e.outcome = 'goal' AND e.team_id = {side}.team_id))"

    check_columns = named_columns(
        home_goals=goal_count_sql("home_team"),
        away_goals=goal_count_sql("away_team"),
        orphans="sort_array(array_except(events.player_id, players.player_id))",
        positions=f"sort_array(array_except(players.position, array({sql_string_list(KNOWN_POSITIONS)})))",
        undecided="size(filter(events, e -> e.outcome IS NULL))",
    )
    warnings_expr = rf"""
        map('score_mismatch',
            IF(home_goals != score.home OR away_goals != score.away,
               concat('events imply ', home_goals, '-', away_goals, ' but score says ', score.home, '-', score.away),
               NULL),
            'orphan_event_player',
            IF(size(orphans) > 0,
               concat('player_ids not in roster: [', array_join(slice(orphans, 1, {MAX_LISTED_ORPHANS}), ', '), ']'),
               NULL),
            'unknown_position',
            IF(size(positions) > 0,
               concat('positions not in known set: [\'', array_join(positions, '\', \''), '\']'),
               NULL),
            'missing_outcome',
            IF(undecided > 0, concat(undecided, ' event(s) have no outcome'), NULL))
    """
    return with_column_once(
        matches.select("*", *check_columns), "warnings", warnings_expr
    ).select(*matches.columns, "warnings")


def summarize_faults(validated_versions: DataFrame) -> DataFrame:
    """Count file versions that failed validation by fault ``code`` and ``field``, for feedback to the supplier.

    ``field`` is the fault location with array indices removed. The oldest version is reported as an example.
    """
    return (
        validated_versions.where("fault IS NOT NULL")
        .groupBy(
            *named_columns(
                code="fault.code",
                field=r"regexp_replace(fault.location, r'\[\d+\]', '[]')",
            )
        )
        .agg(
            *named_columns(
                versions="count(*)",
                **_DELIVERY_RANGE_AGGREGATES,
                example_version_id="min(version_id)",
            )
        )
    )


def detect_schema_drift(documents: DataFrame) -> DataFrame:
    """Report unknown keys at each level of the parsed documents, with their counts and first and last ``delivery``."""

    def unknown_keys_sql(level: str, objects_expr: str, known_keys: list[str]) -> str:
        all_keys = f"flatten(transform(array_compact({objects_expr}), object -> map_keys(object)))"
        unknown_keys = f"filter(coalesce({all_keys}, array()), key -> key NOT IN ({sql_string_list(known_keys)}))"
        return f"transform({unknown_keys}, key -> struct('{level}' AS level, key AS field))"

    # Casting the values to an empty struct discards them without reading them.
    keys_only_type = "map<string, struct< >>"
    drift_exprs = [
        unknown_keys_sql(
            level,
            f"array({document_field_sql('' if level == 'root' else level, keys_only_type)})",
            schema.names,
        )
        for level, schema in _OBJECT_SCHEMAS.items()
    ] + [
        unknown_keys_sql(
            level, document_field_sql(level, f"array<{keys_only_type}>"), schema.names
        )
        for level, schema in _ELEMENT_SCHEMAS.items()
    ]
    return (
        documents.selectExpr(
            "version_id", "delivery", f"inline(concat({', '.join(drift_exprs)}))"
        )
        .groupBy("level", "field", "version_id", "delivery")
        .agg(*named_columns(occurrences="count(*)"))
        .groupBy("level", "field")
        .agg(
            *named_columns(
                versions="count(*)",
                occurrences="sum(occurrences)",
                **_DELIVERY_RANGE_AGGREGATES,
            )
        )
    )
