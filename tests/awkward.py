"""A deliberately dirty synthetic dataset that satisfies the table contracts but is otherwise full of edge cases."""

import random
from datetime import timedelta
from pathlib import Path

from pitchledger.functions.events import OUTCOMES
from tests.builders import (
    BASE_TIMESTAMP,
    make_match_document,
    encode,
    make_event,
    make_export,
    file_versions,
    header,
    with_match_id,
    player,
    write_dataset,
)

COMPETITIONS = [
    "Coastal League",
    "Coastal League",
    "COASTAL LEAGUE",
    "Coastal League ",
    'Pohár/%20="1"',
    "杯" * 300,
]
SEASONS = ["2024", "02024", "2024-2025"]
NAMES = [
    "Ann Ode",
    "Ann Ode",
    ' "Quoted", Jr ',
    "Back\\slash\\",
    "Two\nLines",
    "Cr\r\nLf\r",
    "Ðóra 🙂",
    "null",
    '""',
    " ",
    "#",
]
POSITIONS = ["GK", "DF", "MF", "FW", "SUB", "mf", "W'B"]
MATCH_IDS = [-(2**62), -1, 0, *range(1, 36), 2**53 + 1, 2**63 - 1]
PLAYER_IDS = [-3, 0, *range(1, 22), 2**60 + 1, 2**60 + 2]
TEAM_IDS = [1, 1, 1, 2, 3, 4, 5, -6, 2**55 + 1]
COORDINATES = [
    0.0,
    0.1,
    6.4,
    10.0,
    10.1,
    16.4,
    30.0,
    56.7,
    66.6,
    66.7,
    89.9,
    99.9,
    100.0,
]
XG = [None, 0.0, 0.00005, 0.005, 0.1, 0.123456, 0.3, 0.7, 0.99995, 1.0]
BATCHES = {"raw": 10, "raw_update": 20, "never used": 25, "hot fix": 30}


def write_edge_case_dataset(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    manifest = _generate_manifest(rng)
    archived_files = [record for record in manifest if rng.random() < 0.7] + [
        {"source_path": "stray.json"}
    ]
    return write_dataset(
        folder,
        **_generate_match_tables(rng),
        match_exports=_generate_exports(rng),
        match_files=_generate_file_versions(rng),
        source_batches=[
            {"batch": batch, "batch_rank": rank} for batch, rank in BATCHES.items()
        ],
        load_manifest=manifest,
        archive_listing=[
            record | {"size_bytes": 0, "modified_at": BASE_TIMESTAMP}
            for record in archived_files
        ],
        load_runs=[
            {"run_no": run_no, "run_at": BASE_TIMESTAMP - timedelta(days=run_no)}
            for run_no in (1, 2, 5)
        ],
    )


def _generate_match_metadata(rng: random.Random) -> dict:
    month = rng.choice(["2024-02", "2024-11", "2024-12", "2025-01", "2025-03"])
    return {
        "competition": rng.choice(COMPETITIONS),
        "season": rng.choice(SEASONS),
        "match_date": f"{month}-0{rng.randint(1, 2)}",
    }


def _generate_roster(rng: random.Random, team_ids: list[int]) -> list[dict]:
    return [
        player(
            player_id,
            name=(
                rng.choice(NAMES)
                if rng.random() < 0.3
                else NAMES[player_id % len(NAMES)]
            ),
            team_id=rng.choice(team_ids),
            position=rng.choice(POSITIONS),
            minutes=rng.choice([0, 1, 14, 15, 29, 30, 48, 90, 130]),
        )
        for player_id in {1, *rng.sample(PLAYER_IDS, rng.randint(1, 12))}
    ]


def _generate_event(
    rng: random.Random, event_id: int | None, team_ids: list[int]
) -> dict:
    event_type = rng.choice(["pass", "pass", "pass", "shot", *OUTCOMES])
    player_ids = [1, 1, 1, 2, 2, rng.choice(PLAYER_IDS), rng.choice(PLAYER_IDS)]
    return make_event(
        event_id,
        rng.choice(player_ids),
        event_type,
        rng.choice([None, *OUTCOMES[event_type], *OUTCOMES[event_type][:1] * 3]),
        minute=rng.choice([0, 1, 45, 46, 90, 150]),
        second=rng.choice([0, 1, 59]),
        team_id=rng.choice([*team_ids[:1] * 6, *team_ids * 2, 99]),
        x=rng.choice(COORDINATES),
        y=rng.choice(COORDINATES),
        recipient_id=rng.choice([None, *player_ids]) if event_type == "pass" else None,
        xg=rng.choice(XG) if event_type == "shot" else None,
    )


def _generate_match_tables(rng: random.Random) -> dict[str, list[dict]]:
    headers, rosters, events = [], [], []
    for match_id in [None, *MATCH_IDS]:
        team_ids = rng.choices(TEAM_IDS, k=2)
        if match_id is not None and (match_id == 1 or rng.random() < 0.9):
            team_fields = {
                "home_team_id": team_ids[0],
                "away_team_id": team_ids[1],
                "home_team_name": rng.choice(NAMES),
            }
            score = {"score_home": rng.randint(0, 2), "score_away": rng.randint(0, 1)}
            headers.append(
                header(
                    match_id,
                    **_generate_match_metadata(rng),
                    **team_fields,
                    **score,
                    corrected=rng.random() < 0.2,
                )
            )
        if rng.random() < 0.9:
            rosters += with_match_id(match_id, *_generate_roster(rng, team_ids))
        if rng.random() < 0.3:
            rosters += with_match_id(match_id, player(None))
        for i in range(900 if match_id == 1 else rng.choice([0, 1, 30, 80, 150])):
            event = _generate_event(
                rng, rng.choice([None, -i, i // 2, *[i] * 20]), team_ids
            )
            if rng.random() < 0.02:
                event["type"] = None
            events += with_match_id(match_id, event) * (
                150 if (match_id, i) == (1, 7) else rng.choice([2, *[1] * 15])
            )
    rng.shuffle(events)
    return {"match_headers": headers, "match_rosters": rosters, "match_events": events}


def _generate_match_document(rng: random.Random, match_id: int) -> dict:
    team_ids = rng.choices(TEAM_IDS, k=2)
    return make_match_document(
        match_id,
        goals=rng.randint(0, 1),
        **_generate_match_metadata(rng),
        home_team={"team_id": team_ids[0], "name": rng.choice(NAMES)},
        away_team={"team_id": team_ids[1], "name": rng.choice(NAMES)},
        corrected=rng.choice([None, True, False]),
        players=_generate_roster(rng, team_ids),
        events=[
            _generate_event(rng, event_id, team_ids)
            for event_id in rng.sample(range(-5, 200), rng.choice([0, 3, 120]))
        ],
    )


def _generate_exports(rng: random.Random) -> list[dict]:
    exports = []
    for export_id in range(40):
        match = _generate_match_document(
            rng, rng.choice([2, 2, 2, 2, 2, 2, 900, 901, *MATCH_IDS[::3]])
        )
        exports += [
            make_export(export_id, match, rng.choice([0, 1, 24, 24.001, 200]))
        ] * rng.choice([1, 1, 3])
    return exports


def _generate_file_versions(rng: random.Random) -> list[dict]:
    paths = [
        f"{batch}/{folder}/{name}"
        for batch in ("raw", "raw", "raw_update", "hot fix", "unlisted")
        for folder in ("League A", "League A/replays", "Pohár [1]%20*", "_hidden")
        for name in (
            "1.json",
            "1 copy.json",
            "_2.json",
            ".json",
            "é:3.json",
            "4.JSON",
            "5.json.tmp",
        )
    ]
    changes, latest_by_path = [], {}
    for delivery in (2, 3, 7):
        for path in rng.choices(paths, k=90):
            previous = latest_by_path.get(path)
            match = _generate_match_document(
                rng,
                (
                    previous[0]
                    if previous and rng.random() < 0.8
                    else rng.choice([1] * 12 + MATCH_IDS)
                ),
            )
            valid_payload = encode(match)
            invalid_payloads = [
                b"",
                valid_payload[:50],
                valid_payload + b"]",
                encode(match | {"match_id": f" {match['match_id']} "}),
                encode(match | {"match_date": "2025-02-29"}),
                encode(match | {"players": match["players"] * 2}),
            ]
            content = rng.choice(
                [
                    None,
                    previous and previous[1],
                    rng.choice(invalid_payloads),
                    valid_payload,
                    valid_payload,
                    valid_payload,
                ]
            )
            changes.append((delivery, path, content))
            latest_by_path[path] = match["match_id"], content
    return file_versions(*changes)


def _generate_manifest(rng: random.Random) -> list[dict]:
    return [
        {
            "source_path": f"archive/{i}.json",
            "sha256": f"{i:064x}",
            "match_id": rng.choice([777, *MATCH_IDS]),
            "is_owner": rng.random() < 0.6,
            "n_events": rng.choice([0, 1, 30]),
            "n_players": rng.randint(0, 8),
        }
        for i in range(70)
    ]
