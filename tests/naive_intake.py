"""Slow, simple pure-Python reference implementation of document validation and loading, used to test the Spark jobs."""

import calendar
import hashlib
import json
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

from pitchledger import schemas
from pitchledger.functions.events import KNOWN_POSITIONS, OUTCOMES
from tests.compare import table

MALFORMED = object()

_TYPE_CHECKS = {
    "integer": lambda value: type(value) is int and -(2**63) <= value < 2**63,
    "number": lambda value: type(value) in (int, float),
    "text": lambda value: type(value) is str and value != "",
    "object": lambda value: type(value) is dict,
    "list": lambda value: type(value) is list,
    "filled list": lambda value: type(value) is list and value != [],
}


def parse(content: bytes):
    try:
        return json.loads(content.decode(), parse_constant=int)
    except ValueError:
        return MALFORMED


def claim(content: bytes) -> int | None:
    match parse(content):
        case {"match_id": str(text)} if re.fullmatch(r"\s*[+-]?[0-9]+\s*", text):
            match_id = int(text)
        case {"match_id": int(value) | float(value)} if abs(value) != math.inf:
            match_id = int(value)
        case _:
            return None
    return match_id if _TYPE_CHECKS["integer"](match_id) else None


def fault(content: bytes) -> tuple[str, str] | None:
    """Return the error code and JSON path of the first failed validation rule, or None if the document is valid."""
    root = parse(content)
    if not _TYPE_CHECKS["object"](root):
        return "malformed_json" if root is MALFORMED else "wrong_type", "$"
    for json_path, expected_type, *constraint in _iter_validation_rules(root):
        value = root
        try:
            for segment in re.findall(r"\w+", json_path):
                value = value[int(segment) if segment.isdigit() else segment]
        except KeyError:
            return "missing_field", json_path
        if not _TYPE_CHECKS[expected_type](value):
            return "wrong_type", json_path
        if constraint and not constraint[1](value):
            return constraint[0], json_path
    return None


def _iter_validation_rules(root: dict) -> Iterator[tuple]:
    """Yield (JSON path, type[, error code, predicate]) rules lazily; each assumes all earlier rules have passed."""

    def check_range(max_value: int) -> tuple:
        return "out_of_range", lambda value: 0 <= value <= max_value

    def check_unique(seen_ids: list) -> tuple:
        return "duplicate_id", lambda value: value not in seen_ids

    yield "match_id", "integer"
    for team in ("home_team", "away_team"):
        yield from [
            (team, "object"),
            (f"{team}.team_id", "integer"),
            (f"{team}.name", "text"),
        ]
    yield from [
        ("score", "object"),
        ("score.home", "integer"),
        ("score.away", "integer"),
    ]
    yield "score", "object", "out_of_range", lambda score: min(
        score["home"], score["away"]
    ) >= 0
    yield from [
        ("competition", "text"),
        ("season", "text"),
        ("match_date", "text", "bad_date", _is_valid_date),
    ]
    yield "players", "filled list"
    for i in range(len(root["players"])):
        yield f"players[{i}]", "object"
        yield f"players[{i}].player_id", "integer", *check_unique(
            [player["player_id"] for player in root["players"][:i]]
        )
        yield from [
            (f"players[{i}].position", "text"),
            (f"players[{i}].minutes", "integer", *check_range(130)),
        ]
        yield from [
            (f"players[{i}].name", "text"),
            (f"players[{i}].team_id", "integer"),
        ]
    yield "events", "list"
    for i, event in enumerate(root["events"]):
        yield from [
            (f"events[{i}]", "object"),
            (f"events[{i}].type", "text", "unknown_type", OUTCOMES.__contains__),
        ]
        optional = [
            ("outcome", "text", "illegal_outcome", OUTCOMES[event["type"]].__contains__)
        ]
        optional += {
            "pass": [("recipient_id", "integer")],
            "shot": [("xg", "number", *check_range(1))],
        }.get(event["type"], [])
        required = [
            ("minute", "integer", *check_range(150)),
            ("second", "integer", *check_range(59)),
        ]
        required += [(key, "integer") for key in ("event_id", "team_id", "player_id")]
        required += [(key, "number", *check_range(100)) for key in "xy"]
        for key, *checks in [
            rule for rule in optional if event.get(rule[0]) is not None
        ] + required:
            yield f"events[{i}].{key}", *checks
    event_ids = [event["event_id"] for event in root["events"]]
    for i in range(len(event_ids)):
        yield f"events[{i}].event_id", "integer", *check_unique(event_ids[:i])


def _is_valid_date(text: str) -> bool:
    year, month, day = (
        map(int, text.split("-"))
        if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
        else (0, 0, 0)
    )
    return (
        year > 0
        and 1 <= month <= 12
        and 1 <= day <= calendar.monthrange(year, month)[1]
    )


def header_row(match: dict) -> dict:
    row = {
        name: match[name]
        for name in ("match_id", "competition", "season", "match_date")
    }
    for side in ("home", "away"):
        team = match[f"{side}_team"]
        row |= {
            f"{side}_team_id": team["team_id"],
            f"{side}_team_name": team["name"],
            f"score_{side}": match["score"][side],
        }
    return row | {"corrected": match.get("corrected") not in (None, False, "", [], {})}


def roster_rows(match: dict) -> list[dict]:
    return [
        {
            name: (player | {"match_id": match["match_id"]})[name]
            for name in schemas.ROSTERS.names
        }
        for player in match["players"]
    ]


def event_rows(match: dict) -> list[dict]:
    """Return the match's event rows, sorted by match clock and then event ID."""
    null_fields_by_type = {"pass": {"xg": None}, "shot": {"recipient_id": None}}
    return [
        {name: event.get(name) for name in schemas.EVENT.names}
        | {
            "match_id": match["match_id"],
            "x": float(event["x"]),
            "y": float(event["y"]),
        }
        | (
            {"xg": float(event["xg"])}
            if event["type"] == "shot" and event.get("xg") is not None
            else {}
        )
        | null_fields_by_type.get(event["type"], {"xg": None, "recipient_id": None})
        for event in sorted(
            match["events"],
            key=lambda event: (
                60 * event["minute"] + event["second"],
                event["event_id"],
            ),
        )
    ]


def warning_rows(match: dict) -> list[dict]:
    events = event_rows(match)
    scoring_teams = [row["team_id"] for row in events if row["outcome"] == "goal"]
    implied_score = "-".join(
        str(scoring_teams.count(match[team]["team_id"]))
        for team in ("home_team", "away_team")
    )
    declared_score = "{home}-{away}".format(**match["score"])
    orphan_player_ids = sorted(
        {row["player_id"] for row in events}
        - {row["player_id"] for row in match["players"]}
    )
    unknown_positions = sorted(
        {row["position"] for row in match["players"]}.difference(KNOWN_POSITIONS)
    )
    n_missing_outcomes = [row["outcome"] for row in events].count(None)
    details = {
        "score_mismatch": implied_score != declared_score
        and f"events imply {implied_score} but score says {declared_score}",
        "orphan_event_player": orphan_player_ids
        and f"player_ids not in roster: {orphan_player_ids[:10]}",
        "unknown_position": unknown_positions
        and "positions not in known set: ['" + "', '".join(unknown_positions) + "']",
        "missing_outcome": n_missing_outcomes
        and f"{n_missing_outcomes} event(s) have no outcome",
    }
    return [
        {"match_id": match["match_id"], "code": code, "detail": detail}
        for code, detail in details.items()
        if detail
    ]


@dataclass
class LandingFile:
    path: str
    batch: str
    content: bytes

    def __post_init__(self):
        self.sha256 = hashlib.sha256(self.content).hexdigest()
        self.claim = claim(self.content)
        self.fault = fault(self.content)
        self.match = None if self.fault else parse(self.content)


class LandingHistory:
    """File version history of a dataset's landing zone."""

    def __init__(self, folder: str):
        self.ranks = {
            row["batch"]: row["batch_rank"] for row in table(folder, "source_batches")
        }
        self.versions = sorted(
            table(folder, "match_files"), key=lambda row: row["version_id"]
        )
        self.deliveries = sorted({row["delivery"] for row in self.versions})
        for row in self.versions:
            row["path"] = "{batch}/{folder}/{file_name}".format(**row)
            row["file"] = (
                None
                if row["content"] is None
                else LandingFile(row["path"], row["batch"], row["content"])
            )

    def storage(self, delivery: float = math.inf) -> list[LandingFile]:
        latest_by_path = {
            row["path"]: row["file"]
            for row in self.versions
            if row["delivery"] <= delivery
        }
        return [file for file in latest_by_path.values() if file]


@dataclass
class Ledger:
    """In-memory warehouse model holding each stored match's source file, the manifest, and a report per run."""

    stored: dict[int, LandingFile] = field(default_factory=dict)
    manifest: dict[tuple[str, int], dict] = field(default_factory=dict)
    reports: list[list[tuple[LandingFile, str]]] = field(default_factory=list)

    def load(
        self,
        landing_files: list[LandingFile],
        batch_ranks: dict[str, int],
        delivery: int | None = None,
    ) -> "Ledger":
        scanned_files = [
            file
            for file in landing_files
            if file.batch in batch_ranks and file.path.endswith(".json")
        ]
        report = [
            (file, self._status(file, scanned_files, batch_ranks))
            for file in scanned_files
        ]
        report += [
            (source, "removed")
            for source in self.stored.values()
            if all(file.claim != source.claim for file in scanned_files)
            and all(file.path != source.path for file in landing_files)
        ]
        self.reports.append(report)
        known_entries = dict(self.manifest)
        for file, status in report:
            if status == "removed":
                del self.stored[file.claim]
            if status == "processed":
                self.stored[file.claim] = file
                row_counts = {
                    "n_events": len(file.match["events"]),
                    "n_players": len(file.match["players"]),
                }
                known_entries[file.path, file.claim] = row_counts | {
                    "ingested_in": delivery
                }
        shadowed_entries = [
            (file, False) for file, status in report if status == "shadowed"
        ]
        self.manifest = {
            (file.path, file.claim): known_entries.get(
                (file.path, file.claim),
                {"n_events": 0, "n_players": 0, "ingested_in": None},
            )
            | {
                "path": file.path,
                "match_id": file.claim,
                "sha256": file.sha256,
                "is_owner": is_owner,
            }
            for file, is_owner in shadowed_entries
            + [(file, True) for file in self.stored.values()]
        }
        return self

    def _status(
        self,
        file: LandingFile,
        scanned_files: list[LandingFile],
        batch_ranks: dict[str, int],
    ) -> str:
        if file.claim is None:
            return "unreadable"
        candidates = [
            (batch_ranks[other.batch], other.path)
            for other in scanned_files
            if other.claim == file.claim
        ]
        if max(candidates)[1] != file.path:
            return "shadowed"
        if self.stored.get(file.claim) == file:
            return "unchanged"
        return "invalid" if file.fault else "processed"

    def counts(self, run_index: int = -1) -> dict[str, int]:
        statuses = [status for _, status in self.reports[run_index]]
        counts = {
            status: statuses.count(status)
            for status in ("processed", "unchanged", "shadowed", "removed")
        }
        return counts | {
            "failed": statuses.count("unreadable") + statuses.count("invalid")
        }

    def inventory(self) -> list[dict]:
        """Return one row per stored match with every field that the plans report."""
        inventory_rows = []
        for match_id, file in self.stored.items():
            roster_ids = [player["player_id"] for player in file.match["players"]]
            scorer_ids = [
                row["player_id"]
                for row in event_rows(file.match)
                if row["outcome"] == "goal"
            ]
            manifest_entry = self.manifest[file.path, match_id]
            load_metadata = {
                "source_path": file.path,
                "written_in": manifest_entry["ingested_in"],
                "n_headers": 1,
                "stat_rows": len(roster_ids),
            }
            inventory_rows.append(
                header_row(file.match)
                | manifest_entry
                | load_metadata
                | {"player_goals": sum(map(roster_ids.count, scorer_ids))}
            )
        return inventory_rows
