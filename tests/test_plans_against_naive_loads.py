"""Check the plans that read supplier files against a pure Python reference implementation."""

import math
import re
from collections import defaultdict
from functools import cache

import pytest

from pitchledger import schemas
from pitchledger.jobs.audit import audit_metrics
from pitchledger.plans import intake, loads
from tests import naive_intake as naive
from tests.builders import encode, file_versions, write_dataset
from tests.compare import (
    assert_projected_rows_equal,
    assert_matches_sql,
    assert_rows_equal,
    rows,
    get_sql_rows,
    table,
)
from tests.naive_intake import LandingHistory, Ledger

BATCHES = ("raw", "fix")


@pytest.fixture(scope="module", autouse=True)
def shared_weekly_loads():
    """Cache the weekly loads, since several plans run the same ones and differ only in what they read back."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(loads, "_load_weekly", cache(loads._load_weekly))
        yield


@pytest.fixture
def weekly(history) -> Ledger:
    ledger = Ledger()
    for delivery in history.deliveries:
        ledger.load(history.storage(delivery), history.ranks, delivery)
    return ledger


@pytest.fixture
def fresh(history) -> Ledger:
    return Ledger().load(history.storage(), history.ranks)


def write_ledger_dataset(ledger: Ledger, folder) -> str:
    matches = [file.match for file in ledger.stored.values()]
    return write_dataset(
        folder,
        match_headers=[naive.header_row(match) for match in matches],
        match_rosters=[row for match in matches for row in naive.roster_rows(match)],
        match_events=[row for match in matches for row in naive.event_rows(match)],
        load_manifest=list(ledger.manifest.values()),
    )


def run_two_loads(
    history: LandingHistory, first_ranks: dict, second_ranks: dict
) -> tuple[dict, list[dict], dict]:
    """Return the matches after the first load (by ID), those after the second, and their owner files' final status."""
    ledger = Ledger().load(history.storage(), first_ranks)
    before = {row["match_id"]: row for row in ledger.inventory()}
    ledger.load(history.storage(), second_ranks)
    statuses = {
        file.claim: status
        for file, status in ledger.reports[-1]
        if status != "shadowed"
    }
    return before, ledger.inventory(), statuses


def test_validate_documents(spark, dataset, history):
    results_df = intake.validate_documents(spark, dataset)
    faults = {
        row["version_id"]: row["file"].fault or (None, None)
        for row in history.versions
        if row["file"]
    }
    assert_rows_equal(
        results_df.withColumn("message", results_df.message.isNotNull()),
        (
            {
                "version_id": version,
                "valid": not code,
                "code": code,
                "location": location,
                "message": bool(code),
            }
            for version, (code, location) in faults.items()
        ),
    )


def test_fault_summary(spark, dataset, history):
    versions_by_fault = defaultdict(list)
    for version in history.versions:
        if version["file"] and version["file"].fault:
            code, location = version["file"].fault
            versions_by_fault[code, re.sub(r"\d", "", location)].append(version)
    assert_rows_equal(
        intake.fault_summary(spark, dataset),
        (
            {
                "code": code,
                "field": field,
                "versions": len(versions),
                "example_version_id": versions[0]["version_id"],
            }
            | {"first_delivery": min(row["delivery"] for row in versions)}
            | {"last_delivery": max(row["delivery"] for row in versions)}
            for (code, field), versions in versions_by_fault.items()
        ),
    )


def test_resolve_owners(spark, dataset, fresh):
    roles = [
        (file, status if status in ("shadowed", "unreadable") else "owner")
        for file, status in fresh.reports[0]
    ]
    owner_paths = {file.claim: file.path for file, role in roles if role == "owner"}
    assert_rows_equal(
        intake.resolve_owners(spark, dataset),
        (
            {
                "path": file.path,
                "match_id": file.claim,
                "role": role,
                "owner_path": owner_paths.get(file.claim),
            }
            for file, role in roles
        ),
    )


@pytest.mark.parametrize(
    ("plan", "rows_of"),
    [
        (intake.flatten_matches, lambda match: [naive.header_row(match)]),
        (intake.unnest_players, naive.roster_rows),
        (
            intake.unnest_events,
            lambda match: [
                row | {"event_no": n}
                for n, row in enumerate(naive.event_rows(match), 1)
            ],
        ),
        (intake.load_warnings, naive.warning_rows),
    ],
)
def test_extracts_rows_from_loadable_matches(spark, dataset, fresh, plan, rows_of):
    assert_rows_equal(
        plan(spark, dataset),
        (row for file in fresh.stored.values() for row in rows_of(file.match)),
    )


def test_schema_drift(spark, dataset, history):
    unknown_fields = defaultdict(list)
    for version in history.versions:
        root = naive.parse(version["content"] or b"")
        if isinstance(root, dict):
            levels = [
                ("root", [root], schemas.MATCH),
                ("score", [root.get("score")], schemas.SCORE),
            ]
            levels += [
                (team, [root.get(team)], schemas.TEAM)
                for team in ("home_team", "away_team")
            ]
            levels += [
                ("players", root.get("players"), schemas.PLAYER),
                ("events", root.get("events"), schemas.EVENT),
            ]
            for level, items, schema in levels:
                objects = (
                    [item for item in items if isinstance(item, dict)]
                    if isinstance(items, list)
                    else []
                )
                for key in (
                    key for item in objects for key in item if key not in schema.names
                ):
                    unknown_fields[level, key].append(
                        (version["delivery"], version["version_id"])
                    )
    assert_rows_equal(
        intake.schema_drift(spark, dataset),
        (
            {
                "level": level,
                "field": key,
                "versions": len(set(occurrences)),
                "occurrences": len(occurrences),
            }
            | {
                "first_delivery": min(occurrences)[0],
                "last_delivery": max(occurrences)[0],
            }
            for (level, key), occurrences in unknown_fields.items()
        ),
    )


@pytest.mark.costly
def test_initial_load(spark, dataset, history):
    ledger = Ledger().load(
        history.storage(min(history.deliveries, default=math.inf)), history.ranks
    )
    assert_projected_rows_equal(loads.initial_load(spark, dataset), ledger.inventory())


@pytest.mark.costly
def test_full_refresh(spark, dataset, fresh):
    assert_projected_rows_equal(
        loads.full_refresh(spark, dataset),
        (row | {"runs": 1} for row in fresh.inventory()),
    )


@pytest.mark.costly
def test_load_run_report(spark, dataset, history, weekly):
    assert_rows_equal(
        loads.load_run_report(spark, dataset),
        (
            {
                "delivery": delivery,
                "path": file.path,
                "match_id": file.claim,
                "status": status,
            }
            for delivery, report in zip(history.deliveries, weekly.reports)
            for file, status in report
        ),
    )


@pytest.mark.costly
def test_load_run_summary(spark, dataset, history, weekly):
    expected = []
    for run, delivery in enumerate(history.deliveries):
        counts = weekly.counts(run)
        warnings = sum(
            len(naive.warning_rows(file.match))
            for file, status in weekly.reports[run]
            if status == "processed"
        )
        flags = {
            "data_changed": bool(counts["processed"] or counts["removed"]),
            "succeeded": not counts["failed"],
        }
        expected.append({"delivery": delivery, "warnings": warnings} | counts | flags)
    assert_rows_equal(loads.load_run_summary(spark, dataset), expected)


@pytest.mark.costly
def test_quarantine_failures(spark, dataset, weekly):
    failures = [
        [file for file, status in report if status in ("unreadable", "invalid")]
        for report in weekly.reports
    ]
    source_paths = {file.path for file in weekly.stored.values()}
    expected = []
    for file in failures[-1] if failures else []:
        code, location = (
            ("unreadable_match_id", None) if file.claim is None else file.fault
        )
        expected.append(
            {
                "path": file.path,
                "match_id": file.claim,
                "code": code,
                "location": location,
            }
            | {
                "failed_runs": sum(
                    failed.path == file.path for run in failures for failed in run
                )
            }
            | {
                "last_good_kept": (
                    file.path in source_paths
                    if file.claim is None
                    else file.claim in weekly.stored
                )
            }
        )
    assert_rows_equal(
        loads.quarantine_failures(spark, dataset).drop("message"), expected
    )


@pytest.mark.costly
def test_update_manifest(spark, dataset, weekly):
    records = rows(loads.update_manifest(spark, dataset))
    ingestion_times = {
        (record["ingested_in"], record.pop("ingested_at")) for record in records
    }
    assert_rows_equal(records, weekly.manifest.values())
    assert len(ingestion_times) == len(dict(ingestion_times))
    assert all(
        (delivery is None) == (timestamp is None)
        for delivery, timestamp in ingestion_times
    )


@pytest.mark.costly
def test_files_to_season_stats(spark, dataset, weekly, tmp_path):
    assert_matches_sql(
        loads.files_to_season_stats(spark, dataset),
        write_ledger_dataset(weekly, tmp_path),
        "player_season_stats",
    )


@pytest.mark.costly
def test_load_then_audit(spark, dataset, history, tmp_path):
    ledger, expected = Ledger(), []
    for delivery in history.deliveries:
        folder = write_ledger_dataset(
            ledger.load(history.storage(delivery), history.ranks),
            tmp_path / str(delivery),
        )
        expected += [
            check | {"delivery": delivery}
            for check in get_sql_rows(folder, "audit_warehouse")
        ]
    assert_rows_equal(loads.load_then_audit(spark, dataset), expected)


@pytest.mark.costly
def test_preview_last_delivery(spark, dataset, history):
    ledger = Ledger()
    for delivery in [*history.deliveries[-2:-1], math.inf]:
        ledger.load(history.storage(delivery), history.ranks)
    assert_rows_equal(
        loads.preview_last_delivery(spark, dataset).select(
            "path", "match_id", "status"
        ),
        (
            {"path": file.path, "match_id": file.claim, "status": status}
            for file, status in ledger.reports[-1]
        ),
    )


@pytest.mark.costly
def test_load_update_batch(spark, dataset, history):
    before, after, statuses = run_two_loads(history, {"raw": 1}, history.ranks)
    format_score = "{score_home}-{score_away}".format_map
    assert_projected_rows_equal(
        loads.load_update_batch(spark, dataset),
        (
            new
            | {
                "change": "replaced" if old else "new",
                "new_score": format_score(new),
                "new_events": new["n_events"],
            }
            | {
                "old_score": old and format_score(old),
                "old_events": old and old["n_events"],
            }
            for old, new in ((before.get(row["match_id"]), row) for row in after)
            if statuses.get(new["match_id"]) == "processed"
        ),
    )


@pytest.mark.costly
def test_narrower_run(spark, dataset, history):
    before, after, statuses = run_two_loads(history, history.ranks, {"raw": 1})

    def get_effect(match_id: int) -> str:
        write_effect = "restored" if match_id in before else "added"
        return {"unchanged": "unchanged", "processed": write_effect}.get(
            statuses.get(match_id), "kept"
        )

    assert_projected_rows_equal(
        loads.narrower_run(spark, dataset),
        (row | {"effect": get_effect(row["match_id"])} for row in after),
    )


@pytest.mark.costly
def test_season_changes(spark, dataset, history, tmp_path):
    key_cols = ("player_id", "competition", "season")
    value_cols = ("name", "team_id", "matches_played", "minutes", "goals", "xg")
    ledger, before, expected = Ledger(), {}, []
    for delivery in history.deliveries:
        ledger.load(history.storage(delivery), history.ranks, delivery)
        stats = get_sql_rows(
            write_ledger_dataset(ledger, tmp_path / str(delivery)),
            "player_season_stats",
        )
        after = {tuple(map(row.get, key_cols)): row for row in stats}
        for key in before.keys() | after:
            if (old := before.get(key, {})) != (new := after.get(key, {})):
                changed_cols = (
                    ",".join(sorted(name for name in new if old[name] != new[name]))
                    if old and new
                    else None
                )
                change = "update" if changed_cols else "insert" if new else "delete"
                expected.append(
                    dict(
                        zip(key_cols, key),
                        delivery=delivery,
                        change=change,
                        changed_columns=changed_cols,
                    )
                    | {name: new.get(name) for name in value_cols}
                )
        before = after
    assert_rows_equal(loads.season_changes(spark, dataset), expected)


@pytest.mark.costly
def test_archived_files(spark, dataset, history):
    intervals, open_intervals, first_seen = [], {}, {}
    for delivery in history.deliveries:
        scanned = [
            f
            for f in history.storage(delivery)
            if f.batch in history.ranks and f.path.endswith(".json")
        ]
        file_sizes = {(file.path, file.sha256): len(file.content) for file in scanned}
        for expired_key in open_intervals.keys() - file_sizes:
            open_intervals.pop(expired_key)["until_delivery"] = delivery
        for path, sha256 in file_sizes.keys() - open_intervals:
            interval = {
                "path": path,
                "from_delivery": delivery,
                "until_delivery": None,
                "sha256": sha256,
            }
            interval |= {
                "size_bytes": file_sizes[path, sha256],
                "archived_in": first_seen.setdefault(sha256, delivery),
            }
            intervals.append(open_intervals.setdefault((path, sha256), interval))
    assert_rows_equal(intake.archived_files(spark, dataset), intervals)
