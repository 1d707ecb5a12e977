"""Strict validation of match documents. Any failed check rejects the whole match, and the first failure is reported.

Every rule is a Spark expression over one document, so validation needs neither a shuffle nor a Python UDF. It has
two stages. A typed parse and a fast precheck accept the documents that are clearly valid. Only the rest are parsed
again as variants and checked rule by rule, which is several times slower but identifies the error and its location.
That stage still skips players and events that pass the precheck or come after the first failure.
"""

from pyspark.sql import DataFrame

from pitchledger import schemas
from pitchledger.functions.checks import (
    Check,
    VariantField,
    first_failure,
    variant_type,
    within,
)
from pitchledger.functions.events import OUTCOMES
from pitchledger.functions.expressions import (
    let_binding,
    with_column_once,
    struct_expr,
    with_columns,
    sql_string_list,
)
from pitchledger.operators.documents import (
    document_field_sql,
    with_document,
    with_typed_document,
)

# Inclusive bounds of the numeric fields.
MINUTES_PLAYED_RANGE = (0, 130)
MINUTE_RANGE = (0, 150)
SECOND_RANGE = (0, 59)
COORDINATE_RANGE = (0, 100)
XG_RANGE = (0, 1)

# Fields specific to one event type. On any other type they are not validated and are set to null.
EVENT_TYPE_BY_FIELD = {"recipient_id": "pass", "xg": "shot"}

# JSON values of ``corrected`` that count as false. Anything else counts as true, even the string "false".
FALSY_JSON_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")

_REQUIRED_EVENT_FIELDS = (
    "event_id",
    "team_id",
    "player_id",
    "minute",
    "second",
    "x",
    "y",
)
_EVENT_BOUNDS = {
    "minute": MINUTE_RANGE,
    "second": SECOND_RANGE,
    "x": COORDINATE_RANGE,
    "y": COORDINATE_RANGE,
    "xg": XG_RANGE,
}

# Only JSON objects can be cast to an empty struct, so the cast serves as a type check.
_ANY_OBJECT = "struct<>"
# The header's few string fields are parsed as variants to distinguish the string "2024" from the number 2024.
_UNTYPED_FIELDS = dict.fromkeys(
    ("competition", "season", "corrected"), schemas.VARIANT
) | dict.fromkeys(
    ("home_team", "away_team"),
    schemas.struct(team_id=schemas.LONG, name=schemas.VARIANT),
)
_TYPED_FIELDS = {field.name: field.dataType for field in schemas.MATCH} | {
    "corrected": schemas.VARIANT
}
_RAW_SCHEMA = schemas.struct(**_TYPED_FIELDS | _UNTYPED_FIELDS)


def validate(files: DataFrame) -> DataFrame:
    """Validate each file's ``content``, adding a ``fault`` if it is invalid or the ``schemas.MATCH`` columns if valid."""
    # Spark generates code for a projection around its lambdas, but fully interprets a generator that contains any.
    parsed = with_columns(
        with_typed_document(files, "_sent", _RAW_SCHEMA),
        _passes=_passes_match_precheck("_sent"),
    )
    prechecked = with_column_once(parsed, "_sound", "_passes")
    validated = _with_first_failure(with_document(prechecked, wanted="NOT _sound"))
    fault = struct_expr(
        code="_failure[0]",
        location="_failure[1]",
        message="concat(_failure[1], ' ', _failure[2])",
    )
    match_columns = [
        f"CASE WHEN _sound THEN CAST(_sent.{name} AS {data_type.simpleString()}) WHEN _failure IS NULL"
        f" THEN {document_field_sql(name, data_type.simpleString())} END AS {name}"
        for name, data_type in _TYPED_FIELDS.items()
    ]
    return _normalize_matches(
        validated.selectExpr(
            *files.columns,
            f"IF(_failure IS NULL, NULL, {fault}) AS fault",
            *match_columns,
        )
    )


def _normalize_matches(matches: DataFrame) -> DataFrame:
    """Convert ``corrected`` to a boolean and null out the fields that do not apply to an event's type."""
    event_fields = {name: f"event.{name}" for name in schemas.EVENT.names}
    for name, event_type in EVENT_TYPE_BY_FIELD.items():
        event_fields[name] = f"IF(event.type = '{event_type}', event.{name}, NULL)"
    has_inapplicable_field = " OR ".join(
        f"event.{name} IS NOT NULL AND event.type != '{expected_type}'"
        for name, expected_type in EVENT_TYPE_BY_FIELD.items()
    )
    return with_columns(
        matches,
        corrected=f"coalesce(to_json(corrected) NOT IN ({sql_string_list(FALSY_JSON_VALUES)}), false)",
        events=f"IF(exists(events, event -> {has_inapplicable_field}), transform(events, event -> {struct_expr(**event_fields)}), events)",
    )


def _passes_match_precheck(match: str) -> str:
    """Build a predicate on a typed document that is true for nearly all valid documents and never for invalid ones."""
    header_strings = [
        f"{match}.{path}"
        for path in ("home_team.name", "away_team.name", "competition", "season")
    ]
    return f"""(
        {_all_not_null(f"{match}.match_id", f"{match}.home_team.team_id", f"{match}.away_team.team_id")}
        AND {" AND ".join(f"{variant_type(value)} = 'STRING' AND string({value}) != ''" for value in header_strings)}
        AND {match}.score.home >= 0 AND {match}.score.away >= 0
        AND {_is_date(f"{match}.match_date")}
        AND size({match}.players) > 0
        AND forall({match}.players, p -> {_passes_player_precheck("p")})
        AND (size({match}.events) = 0 OR {_passes_events_precheck(f"{match}.events")})
        AND {_all_distinct(f"{match}.players.player_id")} AND {_all_distinct(f"{match}.events.event_id")}
    ) IS TRUE"""


def _passes_player_precheck(player: str) -> str:
    """Build the precheck predicate for one player of a typed document.

    The typed parse is strict about numbers, but it coerces any value to a string where a string is expected. A
    string that looks like another JSON type therefore fails the precheck and goes through full validation.
    """
    non_string_pattern = (
        r"""r'\A([\[{"]|(|true|false|-?[0-9.]+([eE][+-]?[0-9]+)?)\z)'"""
    )
    return f"""
        {_all_not_null(f"{player}.player_id", f"{player}.team_id")} AND {within(f"{player}.minutes", MINUTES_PLAYED_RANGE)}
        AND {player}.name NOT RLIKE {non_string_pattern} AND {player}.position NOT RLIKE {non_string_pattern}
    """


def _is_plain_event(event: str) -> str:
    """Build the precheck predicate for one event of a typed document."""
    return f"""
        {_all_not_null(*(f"{event}.{name}" for name in _REQUIRED_EVENT_FIELDS))}
        AND {" AND ".join(f"{within(f'{event}.{name}', bounds)} IS NOT FALSE" for name, bounds in _EVENT_BOUNDS.items())}
        AND {_is_known_action(event)}
    """


def _passes_events_precheck(events: str) -> str:
    """Build the event precheck for a whole array, field by field, in compiled loops. Only strings need a lambda.

    Nulls are detected by searching for a sentinel, as ``array_contains`` returns false only if the array has no
    nulls. An id that happens to equal the sentinel just falls back to full validation.
    """
    no_nulls = [
        f"NOT array_contains({events}.{name}, -{2**31 - 1})"
        for name in _REQUIRED_EVENT_FIELDS
    ]
    in_range = [
        f"(array_min({events}.{name}) >= {low} AND array_max({events}.{name}) <= {high}) IS NOT FALSE"
        for name, (low, high) in _EVENT_BOUNDS.items()
    ]
    return " AND ".join(
        [*no_nulls, *in_range, f"forall({events}, e -> {_is_known_action('e')})"]
    )


def _is_known_action(event: str) -> str:
    cases = (
        f"WHEN '{name}' THEN ({event}.outcome IN ({sql_string_list(allowed)})) IS NOT FALSE"
        for name, allowed in OUTCOMES.items()
    )
    return f"CASE {event}.type {' '.join(cases)} END"


def _all_not_null(*values: str) -> str:
    return " AND ".join(f"{value} IS NOT NULL" for value in values)


def _with_first_failure(documents: DataFrame) -> DataFrame:
    """Add ``_failure``, the first failed check, in rule order, of each document that did not pass the precheck.

    Spark builds a cast for every value that it extracts from a variant. So only the ids are extracted for a whole
    list, and only if the header is valid and the typed parse has failed.
    """
    id_columns = {}
    for name, key in (("players", "player_id"), ("events", "event_id")):
        id_structs = document_field_sql(name, f"array<struct<{key} bigint>>")
        id_columns[f"_{name}"] = (
            f"IF(_in_header IS NULL, coalesce(_sent.{name}.{key}, {id_structs}.{key}), NULL)"
        )
    with_ids = with_columns(
        with_columns(documents, _in_header=first_failure(_build_header_checks())),
        **id_columns,
    )
    with_ids = with_columns(
        with_ids,
        _player_ids="array_distinct(_players)",
        _event_ids="array_distinct(_events)",
    )

    has_players = _document_field("players").is_container(
        "_players IS NOT NULL AND size(_players) > 0", "a non-empty list"
    )
    has_events = _document_field("events").is_container("_events IS NOT NULL", "a list")
    is_first_occurrence = "get(_player_ids, i) <=> typed.player_id"
    event_id = VariantField("_events[i]", "_events[i]", ".event_id")
    ordered_failures = [
        "_in_header",
        first_failure(has_players),
        _first_failure_in_list(
            "players",
            _player_checks(),
            screen=f"{is_first_occurrence} AND {_passes_player_precheck('typed')}",
        ),
        first_failure(has_events),
        _first_failure_in_list(
            "events", _event_checks(), screen=_is_plain_event("typed")
        ),
        _first_failure_at_positions(
            "events",
            _list_positions_sql("events"),
            first_failure(_build_uniqueness_checks(event_id, "_event_ids")),
        ),
    ]
    failure = f"IF(_sound, CAST(NULL AS array<string>), coalesce({', '.join(ordered_failures)}))"
    return with_column_once(with_ids, "_failure", failure)


def _build_header_checks() -> list[Check]:
    root = VariantField("document", document_field_sql("", _ANY_OBJECT), "$")
    home = _document_field("score.home", "bigint")
    away = _document_field("score.away", "bigint")
    date = _document_field("match_date", "string")
    return [
        *root.reject_if(
            "document IS NULL",
            "malformed_json",
            "must be exactly one JSON value in UTF-8",
        ),
        *root.reject_if(f"{root.typed} IS NULL", "wrong_type", "must be an object"),
        *_document_field("match_id", "bigint").is_integer(),
        *_build_team_checks("home_team"),
        *_build_team_checks("away_team"),
        *_build_object_checks(_document_field("score")),
        *home.is_integer(),
        *away.is_integer(),
        *_document_field("score").reject_if(
            f"least({home.typed}, {away.typed}) < 0",
            "out_of_range",
            "must not be negative",
        ),
        *_document_field("competition", "string").is_text(),
        *_document_field("season", "string").is_text(),
        *date.is_text(),
        *date.reject_if(
            f"NOT {_is_date(date.typed)}",
            "bad_date",
            "must be a real date as YYYY-MM-DD",
        ),
    ]


def _build_team_checks(side: str) -> list[Check]:
    return [
        *_build_object_checks(_document_field(side)),
        *_document_field(f"{side}.team_id", "bigint").is_integer(),
        *_document_field(f"{side}.name", "string").is_text(),
    ]


def _player_checks() -> list[Check]:
    player_id = _element_field("player_id")
    return [
        *player_id.is_integer(),
        *_build_uniqueness_checks(player_id, "_player_ids"),
        *_element_field("position").is_text(),
        *_element_field("minutes").is_integer(MINUTES_PLAYED_RANGE),
        *_element_field("name").is_text(),
        *_element_field("team_id").is_integer(),
    ]


def _event_checks() -> list[Check]:
    event_type = _element_field("type")
    outcome = _element_field("outcome", optional=True)
    type_name = event_type.typed
    is_allowed_outcome = _is_valid_outcome(type_name, outcome.typed)

    def type_specific_field(field: str) -> VariantField:
        return _element_field(
            field,
            optional=True,
            applies=f"{type_name} = '{EVENT_TYPE_BY_FIELD[field]}'",
        )

    return [
        *event_type.is_text(),
        *event_type.reject_if(
            f"{type_name} NOT IN ({sql_string_list(OUTCOMES)})",
            "unknown_type",
            "is not an event type",
        ),
        *outcome.is_text(),
        *outcome.reject_if(
            f"NOT {is_allowed_outcome}",
            "illegal_outcome",
            "is not an outcome of this event type",
        ),
        *type_specific_field("recipient_id").is_integer(),
        *type_specific_field("xg").is_number(XG_RANGE),
        *_element_field("minute").is_integer(MINUTE_RANGE),
        *_element_field("second").is_integer(SECOND_RANGE),
        *_element_field("event_id").is_integer(),
        *_element_field("team_id").is_integer(),
        *_element_field("player_id").is_integer(),
        *_element_field("x").is_number(COORDINATE_RANGE),
        *_element_field("y").is_number(COORDINATE_RANGE),
    ]


def _is_date(text: str) -> str:
    return rf"({text} RLIKE r'\A(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\z' AND try_cast({text} AS DATE) IS NOT NULL)"


def _is_valid_outcome(event_type: str, outcome: str) -> str:
    cases = " ".join(
        f"WHEN '{name}' THEN {outcome} IN ({sql_string_list(allowed)})"
        for name, allowed in OUTCOMES.items()
    )
    return f"CASE {event_type} {cases} END"


def _all_distinct(values: str) -> str:
    return f"size(array_distinct({values})) = size({values})"


def _document_field(path: str, sql_type: str = _ANY_OBJECT) -> VariantField:
    return VariantField(
        document_field_sql(path), document_field_sql(path, sql_type), path
    )


def _element_field(field: str, **options) -> VariantField:
    """Return a field of the list element at position ``i``, as bound by ``_first_failure_in_list``."""
    return VariantField(
        f"item.sent.{field}", f"item.typed.{field}", f".{field}", **options
    )


def _build_object_checks(value: VariantField) -> list[Check]:
    return value.is_container(f"{value.typed} IS NOT NULL", "an object")


def _build_uniqueness_checks(
    element_id: VariantField, distinct_ids: str
) -> list[Check]:
    """Reject duplicate ids. A list and its order-preserving deduplicated copy first differ at the first duplicate."""
    is_duplicate = f"NOT get({distinct_ids}, i) <=> {element_id.typed}"
    return element_id.reject_if(is_duplicate, "duplicate_id", "repeats an earlier id")


def _first_failure_in_list(list_name: str, checks: list[Check], screen: str) -> str:
    """Build SQL for the first failure among a list's elements, each of which must be an object that passes ``checks``.

    If the typed parse succeeded, elements that satisfy the ``screen`` precheck are known to be valid and are skipped.
    The others are converted lazily, both to variants, to inspect their JSON types, and to their schema types.
    """
    element_schema = _TYPED_FIELDS[list_name].elementType
    variant_schema = schemas.struct(
        **dict.fromkeys(element_schema.names, schemas.VARIANT)
    )
    raw, typed = (
        f"try_variant_get(elements[i], '$', '{schema.simpleString()}')"
        for schema in (variant_schema, element_schema)
    )
    item = struct_expr(sent=raw, typed=f"coalesce(get(_sent.{list_name}, i), {typed})")
    is_object = VariantField("item.sent", "item.typed", "").reject_if(
        "item.sent IS NULL", "wrong_type", "must be an object"
    )
    failure = _first_failure_at_positions(
        list_name,
        "doubtful",
        let_binding("item", item, first_failure(is_object + checks)),
    )
    positions_to_check = f"array_compact(transform(_sent.{list_name}, (typed, i) -> IF({screen}, NULL, i)))"
    guarded_failure = f"IF(size(doubtful) > 0, {let_binding('elements', document_field_sql(list_name, 'array<variant>'), failure)}, NULL)"
    return let_binding(
        "doubtful",
        f"coalesce({positions_to_check}, {_list_positions_sql(list_name)})",
        guarded_failure,
    )


def _list_positions_sql(list_name: str) -> str:
    return f"transform(_{list_name}, (id, i) -> i)"


def _first_failure_at_positions(list_name: str, positions: str, failure: str) -> str:
    """Build SQL for the first ``failure`` at any ``i`` in ``positions``, with its list path. Later ones are skipped."""
    failure_with_path = f"IF(failure IS NULL, NULL, array(failure[0], concat('{list_name}[', i, ']', failure[1]), failure[2]))"
    merge_lambda = f"(found, i) -> coalesce(found, {let_binding('failure', failure, failure_with_path)})"
    return f"aggregate({positions}, CAST(NULL AS array<string>), {merge_lambda})"
