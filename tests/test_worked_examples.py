"""Tests for analysis and audit plans on three synthetic matches, with hand-calculated expected values."""

import pytest

from pitchledger.plans import analysis, upkeep
from tests.builders import (
    make_match_document,
    make_event,
    make_export,
    header,
    with_match_id,
    player,
    write_dataset,
)
from tests.compare import assert_rows_equal

LEAGUE = "Coastal League"
SEASON = "2024-2025"
FIRST = "2024-10-05"
SECOND = "2024-10-12"

HEADERS = [
    header(1, score_home=1),
    header(
        2,
        match_date=SECOND,
        home_team_id=2,
        home_team_name="Hill United",
        away_team_id=3,
        away_team_name="Dale",
    )
    | {"score_home": 2, "score_away": 2},
    header(3, match_date="2024-10-19", home_team_id=3, away_team_id=3, score_home=5),
]
ROSTERS = [
    *with_match_id(1, player(8), player(9), player(24, minutes=20)),
    *with_match_id(
        2, player(9, team_id=2, minutes=45, name="Nine"), player(24, minutes=0)
    ),
    *with_match_id(4, player(8)),
]
EVENTS = [
    # Home team: three completed passes and a goal. Away team: an incomplete pass, a dribble and a duplicated shot.
    *with_match_id(
        1,
        make_event(1, 8, "pass", "complete", recipient_id=9, x=30.0),
        make_event(2, 9, "pass", "complete", recipient_id=8, x=50.0),
        make_event(3, 8, "pass", "complete", recipient_id=9, x=60.0),
        make_event(4, 24, "tackle", "lost"),
        make_event(5, 9, "shot", "goal", xg=0.3, x=100.0),
        make_event(6, 24, "pass", "incomplete", recipient_id=25),
        make_event(7, 24, "dribble", None, x=45.0),
        *[make_event(8, 24, "shot", "saved", xg=0.05)] * 2,
    ),
    # Two events share an ID (the second has an unrostered player and an unknown team), and one has a null ID.
    *with_match_id(
        2,
        make_event(1, 9, "tackle", "won", team_id=2),
        make_event(1, 31, "foul", "won", team_id=7),
    ),
    *with_match_id(2, make_event(None, 24, "foul", "committed")),
    *with_match_id(4, make_event(1, 8, "pass", "complete", recipient_id=9)),
]
MANIFEST = [
    {
        "source_path": f"{match_id}.json",
        "match_id": match_id,
        "is_owner": is_owner,
        "n_players": n_players,
        "n_events": n_events,
    }
    for match_id, is_owner, n_players, n_events in [
        (1, True, 3, 9),
        (2, True, 2, 2),
        (3, False, 0, 0),
        (4, True, 1, 1),
    ]
]

EXPECTED = {
    analysis.league_table: [
        (LEAGUE, SEASON, 1, "Harbour Town", 1, 1, 0, 0, 1, 0, 3, 1),
        (LEAGUE, SEASON, 3, "Dale", 1, 0, 1, 0, 2, 2, 1, 2),
        (LEAGUE, SEASON, 2, "Hill United", 2, 0, 1, 1, 2, 3, 1, 3),
    ],
    analysis.player_form: [
        (8, 1, FIRST, 1, 90, 0, 0.0, 0.0),
        (9, 1, FIRST, 1, 90, 1, 0.3, 0.3),
        (9, 2, SECOND, 2, 135, 1, 0.3, 0.2),
        (24, 1, FIRST, 1, 20, 0, 0.1, None),
    ],
    analysis.player_team_spells: [
        (8, 1, 1, "Player 8", FIRST, FIRST, 1, 90, None),
        (9, 1, 1, "Player 9", FIRST, FIRST, 1, 90, 2),
        (9, 2, 2, "Nine", SECOND, SECOND, 1, 45, None),
        (24, 1, 2, "Player 24", FIRST, SECOND, 2, 20, None),
    ],
    analysis.player_percentiles: [
        (8, LEAGUE, SEASON, 2, 0.0, 0.0, 0.0),
        (9, LEAGUE, SEASON, 2, 100.0, 100.0, 100.0),
    ],
    analysis.match_timeline: [
        (1, 1, 0, 5, 1, 9, "goal", 1, 0, 0.3, 0.0),
        (1, 2, 0, 8, 2, 24, "saved", 1, 0, 0.3, 0.05),
        (1, 3, 0, 8, 2, 24, "saved", 1, 0, 0.3, 0.1),
    ],
    analysis.possession_chains: [
        (1, 1, 1, 4, 3, 2, 1, 5, 30.0, 100.0, "goal"),
        (1, 2, 2, 1, 1, 1, 6, 6, 40.0, 40.0, "lost"),
        (1, 3, 2, 2, 0, 1, 7, 8, 45.0, 40.0, "shot"),
        (1, 4, 2, 1, 0, 1, 8, 8, 40.0, 40.0, "shot"),
        (4, 1, 1, 1, 1, 1, 1, 1, 40.0, 40.0, "other"),
    ],
    analysis.chance_creation: [(8, LEAGUE, SEASON, 1, 1, 0.3)],
    analysis.pitch_zones: [
        *((1, "pass", zone_x, 6, 1, 1, 1, 0.25) for zone_x in (3, 4, 5, 6)),
        (1, "shot", 9, 6, 1, 1, 1, 1.0),
        *(
            (2, event_type, 4, 6, 1, 0, 1, 1.0)
            for event_type in ("pass", "dribble", "foul")
        ),
        (2, "shot", 4, 6, 2, 0, 1, 1.0),
        (2, "tackle", 4, 6, 2, 1, 2, 1.0),
        (7, "foul", 4, 6, 1, 1, 1, 1.0),
    ],
    analysis.pass_network: [
        (SEASON, 1, 8, 9, 2, 1, 45.0, 60.0, 1.0, 1),
        (SEASON, 1, 9, 8, 1, 1, 50.0, 60.0, 1.0, 2),
    ],
    analysis.frequent_pass_pairs: [(8, 9, 3, 4), (9, 8, 1, 4)],
    analysis.xg_calibration: [
        (LEAGUE, 3, 1, 1, 0.3, 1.0, 0.49),
        (LEAGUE, 0, 2, 0, 0.05, 0.0, 0.0025),
    ],
    analysis.team_match_stats: [
        (1, "home", 1, 2, 1, 0, 1, 3, 3, 0, 0.3, 0.1, 0.75),
        (1, "away", 2, 1, 0, 1, 2, 1, 0, 0, 0.1, 0.3, 0.25),
        (2, "home", 2, 3, 2, 2, 0, 0, 0, 1, 0.0, 0.0, None),
        (2, "away", 3, 2, 2, 2, 0, 0, 0, 0, 0.0, 0.0, None),
        (3, "home", 3, 3, 5, 0, 0, 0, 0, 0, 0.0, 0.0, None),
        (3, "away", 3, 3, 0, 5, 0, 0, 0, 0, 0.0, 0.0, None),
    ],
    upkeep.correction_diff: [(1, True, True, 2, 6, 2, 0, 0, 2)],
    upkeep.audit_references: [
        (1, "recipient_off_roster", 1),
        (2, "event_team_unknown", 1),
        (2, "actor_off_roster", 1),
        (3, "header_without_roster", 1),
        (3, "same_team_twice", 1),
        (4, "event_without_header", 1),
        (4, "roster_without_header", 1),
    ],
    upkeep.audit_duplicate_event_ids: [(1, 9, 8, 0, 1, 0), (2, 3, 1, 1, 1, 1)],
    upkeep.audit_manifest_consistency: [
        (2, "counts_differ", 2, 2, 2, 3),
        (3, "stored_not_owned", None, None, 0, 0),
        (4, "owned_not_stored", 1, 1, 1, 1),
    ],
    upkeep.repaired_row_counts: [
        (1, 3, 8, 0, 0, 1, 0, 1, 4),
        (2, 2, 1, 1, 0, 0, 1, 0, 0),
        (3, 0, 0, 0, 0, 0, 0, 0, 0),
        (4, 0, 0, 0, 2, 0, 0, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def worked(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("worked"),
        match_headers=HEADERS,
        match_rosters=ROSTERS,
        match_events=EVENTS,
        load_manifest=MANIFEST,
        match_exports=[
            make_export(1, make_match_document(1, goals=1)),
            make_export(2, make_match_document(1, goals=2)),
            make_export(3, make_match_document(9)),
        ],
    )


@pytest.mark.parametrize("plan", EXPECTED)
def test_plan_matches_hand_calculated_values(spark, worked, plan):
    result_df = plan(spark, worked)
    assert_rows_equal(
        result_df,
        (dict(zip(result_df.columns, row, strict=True)) for row in EXPECTED[plan]),
    )
