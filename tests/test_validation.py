"""Tests for document validation and claimed match IDs. All invalid files are synthetic and deliberately corrupted."""

import copy
import json
import random
import re

import pytest

from pitchledger.functions.checks import Check
from pitchledger.operators import flatten, quality, validation
from pitchledger.operators.documents import with_claimed_match_id, with_document
from pitchledger.operators.validation import validate
from pitchledger.schemas import BINARY, INT, LONG, MATCH, struct
from tests import naive_intake as naive
from tests.builders import make_match_document, encode, make_event, make_df, player
from tests.compare import rows

ABSENT = None


def make_modified_document(
    *changes: tuple[str, str | None], base: dict | None = None
) -> bytes:
    """Encode a valid document with each given location replaced by raw JSON text, or removed if ABSENT."""
    match = copy.deepcopy(base or make_match_document())
    for index, (location, text) in enumerate(changes):
        *parent_keys, leaf_key = (
            int(key) if key.isdigit() else key for key in re.findall(r"\w+", location)
        )
        parent = match
        for key in parent_keys:
            parent = parent[key]
        parent[leaf_key] = f"<{index}>"
        if text is ABSENT:
            del parent[leaf_key]
    return re.sub(
        r'"<(\d+)>"',
        lambda placeholder: changes[int(placeholder[1])][1],
        encode(match).decode(),
    ).encode()


def files(spark, contents: list[bytes]):
    records = [
        {"version_id": index, "delivery": 1, "content": content}
        for index, content in enumerate(contents)
    ]
    return make_df(
        spark, struct(version_id=LONG, delivery=INT, content=BINARY), records
    )


def validate_contents(spark, contents: list[bytes]) -> dict[bytes, dict]:
    return {
        row["content"]: row
        for row in rows(validate(with_claimed_match_id(files(spark, contents))))
    }


def get_validation_error(result: dict) -> tuple[str, str] | None:
    return result["fault"] and (result["fault"]["code"], result["fault"]["location"])


VALID_DOCUMENT = encode(make_match_document())
MALFORMED_DOCUMENTS = [
    b"",
    b"  \n",
    VALID_DOCUMENT[:-1],
    VALID_DOCUMENT + b" done",
    VALID_DOCUMENT + b"," + VALID_DOCUMENT,
    VALID_DOCUMENT + b"]",
    VALID_DOCUMENT + b'],"list":[1,' + VALID_DOCUMENT,
    VALID_DOCUMENT + b',{"seal":0}]}',
    b"\xef\xbb\xbf" + VALID_DOCUMENT,
    VALID_DOCUMENT.decode().encode("utf-16"),
    VALID_DOCUMENT.replace(b"Harbour", b"Harb\xf6ur"),
    VALID_DOCUMENT.replace(b"Harbour", b"Har\tbour"),
    VALID_DOCUMENT.replace(b'"', b"'"),
    VALID_DOCUMENT[:-1] + b",}",
    b"/* export */" + VALID_DOCUMENT,
    *(
        make_modified_document((location, text))
        for location in ("events[0].x", "venue")
        for text in ("NaN", "-Infinity", "01", "1.", "+1", '"\\x"')
    ),
]
# Each case is (location, JSON text, error code expected at that location).
INVALID_FIELD_CASES = [
    *(
        (location, ABSENT, "missing_field")
        for location in (
            "match_id",
            "away_team",
            "home_team.name",
            "score",
            "score.away",
        )
    ),
    *(
        (location, ABSENT, "missing_field")
        for location in (
            "season",
            "players",
            "players[1].name",
            "events",
            "events[2].y",
        )
    ),
    *(
        ("match_id", text, "wrong_type")
        for text in ("true", "1.0", "1e0", '"1"', "null", "[1]", str(2**63))
    ),
    *(
        ("competition", text, "wrong_type")
        for text in ('""', "7", "-1.5e999", "false", "{}", '["x"]', "null")
    ),
    *(("players", text, "wrong_type") for text in ("[]", "{}", "null", '"[]"')),
    *(
        (location, text, "wrong_type")
        for location in ("score", "players[2]", "events[1]")
        for text in ("null", "[]", "3", '""')
    ),
    ("events", "{}", "wrong_type"),
    ("players[0].name", "10", "wrong_type"),
    ("players[0].position", '""', "wrong_type"),
    ("events[0].x", '"50"', "wrong_type"),
    ("events[0].y", '"NaN"', "wrong_type"),
    ("events[0].outcome", '""', "wrong_type"),
    ("events[0].recipient_id", "9.0", "wrong_type"),
    ("events[0].recipient_id", '""', "wrong_type"),
    ("events[2].xg", "true", "wrong_type"),
    *(("players[1].minutes", text, "out_of_range") for text in ("-1", "131")),
    *(
        ("events[1].x", text, "out_of_range")
        for text in ("-0.1", "100.01", "1e999", str(10**40))
    ),
    ("events[0].minute", "151", "out_of_range"),
    ("events[0].second", "60", "out_of_range"),
    ("events[2].xg", "1.0001", "out_of_range"),
    *(
        ("match_date", json.dumps(date), "bad_date")
        for date in (
            "2023-02-29",
            "2024-9-01",
            "20240901",
            "2024-W35-7",
            "2024-09-01\n",
            "0000-01-01",
            "２０２４-09-01",
        )
    ),
    *(
        ("events[0].type", text, "unknown_type")
        for text in ('"Pass"', '"pass "', '"header"')
    ),
    *(
        ("events[0].outcome", text, "illegal_outcome")
        for text in ('"goal"', '"Complete"')
    ),
    ("players[2].player_id", "8", "duplicate_id"),
    ("events[2].event_id", "1", "duplicate_id"),
]
VALID_FIELD_CASES = [
    *(
        ("events[0].x", text)
        for text in ("0", "100", "1e2", "-0.0", "100.000000000000000001")
    ),
    *(
        (location, text)
        for location in ("events[0].outcome", "events[0].recipient_id", "events[2].xg")
        for text in ("null", ABSENT)
    ),
    *(
        ("players[0].name", text)
        for text in ('"7"', '"true"', '"{x}"', '" "', '"\\"Ace\\""', '"\\ud83d\\ude42"')
    ),
    *(("events[1].xg", text) for text in ('"high"', "7", "0.5", '{"a": [1]}')),
    ("events[2].recipient_id", "4"),
    ("events[0].minute", "150"),
    ("players[0].minutes", "130"),
    ("players[0].position", '"sweeper"'),
    ("match_id", str(-(2**63))),
    ("match_id", '"x", "match_id": 3'),
    ("score", '{"home": -1}, "score": {"home": 1, "away": 0}'),
    ("match_date", '"2024-02-29"'),
    ("match_date", '"1582-10-10"'),
    ("events", "[]"),
    ("Match_ID", "[]"),
    ("seal", '{"a": 1, "a": 2}'),
    ("misfit", '"yes"'),
]
# Each case has two invalid fields, followed by the location of the error that takes precedence.
ERROR_PRECEDENCE_CASES = [
    (("season", ABSENT), ("away_team.team_id", "null"), "away_team.team_id"),
    (("score.home", "-1"), ("score.away", "1.5"), "score.away"),
    (("score.away", "-1"), ("competition", "1"), "score"),
    (("players[0].name", ABSENT), ("players[0].minutes", "200"), "players[0].minutes"),
    (
        ("players[1].player_id", "8"),
        ("players[1].position", "1"),
        "players[1].player_id",
    ),
    (("events[0].type", "1"), ("players[2].team_id", "null"), "players[2].team_id"),
    (("events[2].minute", "999"), ("events[2].xg", "2"), "events[2].xg"),
    (("events[1].event_id", "1"), ("events[2].y", "101"), "events[2].y"),
]
CLAIMED_MATCH_ID_CASES = {
    "7": 7,
    "-7.9": -7,
    "7e2": 700,
    "true": 1,
    "false": 0,
    '" +007\\n"': 7,
    '"-7"': -7,
    str(2**63 - 1): 2**63 - 1,
    **dict.fromkeys([ABSENT, "null", '""', '"7.0"', '"1_0"', '"٧"', '"- 7"', "[7]"]),
    **dict.fromkeys([str(2**63), f'"{2**63}"', "9.223372036854775808e18", "1e999"]),
}
CORRECTED_FLAG_CASES = {
    **dict.fromkeys(
        [ABSENT, "null", "false", "0", "-0", "0.00", "0e5", "-0e0", '""', "[ ]", "{}"],
        False,
    ),
    **dict.fromkeys(
        ["true", "2", "0.1", "1e-9", '"false"', '"0"', '" "', "[0]", '{"a": null}'],
        True,
    ),
}


@pytest.fixture(scope="module")
def verdicts(spark) -> dict[bytes, dict]:
    changes = [[case[:2]] for case in INVALID_FIELD_CASES + VALID_FIELD_CASES] + [
        case[:2] for case in ERROR_PRECEDENCE_CASES
    ]
    changes += [[("match_id", text)] for text in CLAIMED_MATCH_ID_CASES] + [
        [("corrected", text)] for text in CORRECTED_FLAG_CASES
    ]
    return validate_contents(
        spark,
        [
            *MALFORMED_DOCUMENTS,
            b"[]",
            b"7",
            b"null",
            b"[" + VALID_DOCUMENT + b"]",
            *(make_modified_document(*change) for change in changes),
        ],
    )


@pytest.mark.parametrize("number", range(len(MALFORMED_DOCUMENTS)))
def test_rejects_malformed_json(verdicts, number):
    assert get_validation_error(verdicts[MALFORMED_DOCUMENTS[number]]) == (
        "malformed_json",
        "$",
    )
    assert verdicts[MALFORMED_DOCUMENTS[number]]["claim"] is None


def test_rejects_non_object_root(verdicts):
    for content in (b"[]", b"7", b"null", b"[" + VALID_DOCUMENT + b"]"):
        assert (
            get_validation_error(verdicts[content]),
            verdicts[content]["claim"],
        ) == (("wrong_type", "$"), None)


@pytest.mark.parametrize(("location", "text", "code"), INVALID_FIELD_CASES)
def test_invalid_field_reports_location_and_rejects_match(
    verdicts, location, text, code
):
    result = verdicts[make_modified_document((location, text))]
    assert get_validation_error(result) == (code, location)
    assert result["fault"]["message"].startswith(location)
    assert result["match_id"] is None and result["events"] is None


@pytest.mark.parametrize(("location", "text"), VALID_FIELD_CASES)
def test_accepts_valid_edge_cases(verdicts, location, text):
    assert (
        get_validation_error(verdicts[make_modified_document((location, text))]) is None
    )


@pytest.mark.parametrize(("one", "other", "first"), ERROR_PRECEDENCE_CASES)
def test_reports_first_error_in_rule_order(verdicts, one, other, first):
    assert (
        get_validation_error(verdicts[make_modified_document(one, other)])[1] == first
    )


def test_claimed_match_id_is_parsed_leniently(verdicts):
    assert {
        text: verdicts[make_modified_document(("match_id", text))]["claim"]
        for text in CLAIMED_MATCH_ID_CASES
    } == CLAIMED_MATCH_ID_CASES


def test_truthy_values_set_corrected_flag(verdicts):
    assert {
        text: verdicts[make_modified_document(("corrected", text))]["corrected"]
        for text in CORRECTED_FLAG_CASES
    } == CORRECTED_FLAG_CASES


def test_validation_matches_python_reference_on_fuzzed_documents(spark):
    rng = random.Random(5)
    base = make_match_document()
    locations = [
        *base,
        "corrected",
        "venue",
        "score.home",
        "score.away",
        "home_team.name",
        "away_team.team_id",
    ]
    locations += [f"players[{i}].{key}" for i in range(3) for key in base["players"][0]]
    locations += [
        f"events[{i}].{key}" for i in range(3) for key in [*base["events"][0], "xg"]
    ]
    json_values = [text for _, text, *_ in INVALID_FIELD_CASES + VALID_FIELD_CASES] + [
        '"shot"',
        '"won"',
        "9",
        "2",
        "59",
        "0.5",
    ]
    contents = [
        make_modified_document(
            *(
                (location, rng.choice(json_values))
                for location in rng.sample(locations[10:], 2)
            )
        )
        for _ in range(1500)
    ]
    contents += [
        make_modified_document((location, text))
        for location in locations
        for text in set(json_values)
    ]
    for _ in range(3000):
        start = rng.randrange(len(VALID_DOCUMENT))
        noise = bytes(
            rng.choices(b'{}[],:"\\ 0159.e-tn\n\x00\xc3', k=rng.randint(0, 2))
        )
        contents.append(
            VALID_DOCUMENT[:start]
            + noise
            + VALID_DOCUMENT[start + rng.choice([0, 1, 1, 12]) :]
        )

    for content, result in validate_contents(spark, contents).items():
        assert (get_validation_error(result), result["claim"]) == (
            naive.fault(content),
            naive.claim(content),
        ), content
        if not result["fault"]:
            for extract in (naive.header_row, naive.roster_rows, naive.event_rows):
                assert extract(result) == extract(naive.parse(content)), content


def test_numeric_looking_header_strings_skip_detailed_validation(spark, monkeypatch):
    monkeypatch.setattr(
        validation, "with_document", lambda df, wanted: with_document(df, "false")
    )
    content = encode(
        make_match_document(
            season="2024", competition="true", home_team={"team_id": 1, "name": "1860"}
        )
    )
    result = validate_contents(spark, [content])[content]
    assert (result["fault"], result["season"], result["home_team"]["name"]) == (
        None,
        "2024",
        "1860",
    )


def test_nulls_inapplicable_fields_and_numbers_events_chronologically(spark):
    events = [
        make_event(1, 8, "tackle", "won", minute=50, xg=0.4, recipient_id=9),
        make_event(3, 8, "shot", None, minute=2, second=0, xg=1, recipient_id=9),
        make_event(2, 8, "pass", None, minute=2, second=0, xg=0.4, recipient_id=9),
    ]
    events_df = flatten.extract_numbered_events(
        validate(files(spark, [encode(make_match_document(events=events))]))
    )
    assert events_df.select("event_no", "event_id", "recipient_id", "xg").collect() == [
        (1, 2, 9, None),
        (2, 3, None, 1.0),
        (3, 1, None, None),
    ]


def test_warnings_describe_data_quality_issues(spark):
    match_with_issues = make_match_document(
        2,
        score={"home": 2, "away": 0},
        players=[
            player(1, position="mf"),
            player(2, position="WB"),
            player(3, position="WB"),
            player(4),
        ],
        events=[make_event(n, 120 - n, "foul", None) for n in range(12)]
        + [make_event(50, 4, "shot", "goal")],
    )
    assert quality.find_match_warnings(
        make_df(spark, MATCH, [make_match_document(1), match_with_issues])
    ).collect() == [
        (2, "score_mismatch", "events imply 1-0 but score says 2-0"),
        (
            2,
            "orphan_event_player",
            "player_ids not in roster: [109, 110, 111, 112, 113, 114, 115, 116, 117, 118]",
        ),
        (2, "unknown_position", "positions not in known set: ['WB', 'mf']"),
        (2, "missing_outcome", "12 event(s) have no outcome"),
    ]


def test_schema_drift_counts_unknown_keys_of_objects_only(spark):
    contents = [
        make_modified_document(
            ("venue", '{"city": "X"}'),
            ("events[0].Foot", "null"),
            ("events[1].Foot", "1"),
            ("events[1].xg", "0"),
        ),
        make_modified_document(
            ("venue", "null"),
            ("score.Home", "1"),
            ("players", '[3, {"number": 7}]'),
            ("home_team", '[{"a": 1}]'),
        ),
        b'[{"venue": 1}]',
        b'{"venue": 1} trailing',
    ]
    drift_df = quality.detect_schema_drift(
        with_document(files(spark, contents))
    ).select("level", "field", "versions", "occurrences")
    assert sorted(drift_df.collect()) == [
        ("events", "Foot", 1, 2),
        ("players", "number", 1, 1),
        ("root", "venue", 2, 2),
        ("score", "Home", 1, 1),
    ]


def test_detailed_validation_only_checks_elements_that_fail_precheck(
    spark, monkeypatch
):
    def prepend_sentinel_check(name: str, condition: str) -> None:
        checks = [
            Check(condition, "examined", "", "is sound"),
            *getattr(validation, name)(),
        ]
        monkeypatch.setattr(validation, name, lambda: checks)

    prepend_sentinel_check("_player_checks", "true")
    prepend_sentinel_check("_event_checks", "i != 2")
    content = make_modified_document(("events[2].x", "101"))
    assert get_validation_error(validate_contents(spark, [content])[content]) == (
        "out_of_range",
        "events[2].x",
    )


def test_numeric_fields_of_valid_events_are_prechecked_at_array_level(
    spark, monkeypatch
):
    extreme_id_content = make_modified_document(("events[0].event_id", str(1 - 2**31)))
    assert (
        validate_contents(spark, [extreme_id_content])[extreme_id_content]["events"][0][
            "event_id"
        ]
        == 1 - 2**31
    )

    monkeypatch.setattr(
        validation, "with_document", lambda df, wanted: with_document(df, "false")
    )
    monkeypatch.setattr(validation, "_is_plain_event", lambda name: "false")
    contents = [
        VALID_DOCUMENT,
        make_modified_document(("events", "[]")),
        make_modified_document(("events[2].xg", ABSENT), ("events[0].outcome", "null")),
    ]
    assert [
        result["fault"] for result in validate_contents(spark, contents).values()
    ] == [None, None, None]


def test_validation_short_circuits_after_first_error(spark, monkeypatch):
    checks = [
        Check("IF(i > 1, raise_error('examined'), false)", "", "", ""),
        *validation._event_checks(),
    ]
    monkeypatch.setattr(validation, "_event_checks", lambda: checks)
    content = make_modified_document(("events[1].x", '"50"'), ("events[2].y", '"50"'))
    assert get_validation_error(validate_contents(spark, [content])[content]) == (
        "wrong_type",
        "events[1].x",
    )
