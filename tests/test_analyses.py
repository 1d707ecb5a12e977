"""Edge-case tests for individual analyses."""

import itertools
import math
import random

import pytest

from pitchledger import schemas
from pitchledger.jobs.tracking import archive_tracking
from pitchledger.operators import sequences, sketches, transfers, zones
from pitchledger.operators.expected_points import compute_expected_points
from pitchledger.operators.styles import STYLE_FEATURES, build_style_profiles
from pitchledger.sources.dataset import Dataset
from tests.builders import (
    make_event,
    make_df,
    header,
    with_match_id,
    match_tables,
    player,
)
from tests.compare import assert_rows_equal, rows


def test_expected_points_match_brute_force_enumeration(spark):
    shot_xgs = [(9, 0.3), (9, 0.3), (9, 0.85), (24, 0.5), (24, 0.02)]
    shots = with_match_id(
        1,
        *(
            make_event(1, shooter_id, "shot", None, xg=xg)
            for shooter_id, xg in shot_xgs
        ),
    )
    certain_goal_shots = with_match_id(
        2, make_event(1, 24, "shot", "saved", xg=1.0), make_event(2, 9, "shot", "goal")
    )
    headers, _, events = match_tables(
        spark, [header(1), header(2), header(3)], events=shots + certain_goal_shots
    )
    outcome_probs = {1: 0, 0: 0, -1: 0}
    for scored in itertools.product([True, False], repeat=len(shot_xgs)):
        goal_diff = sum(scored[:3]) - sum(scored[3:])
        outcome_probs[(goal_diff > 0) - (goal_diff < 0)] += math.prod(
            xg if is_goal else 1 - xg for is_goal, (_, xg) in zip(scored, shot_xgs)
        )
    actual = (
        compute_expected_points(headers, events)
        .orderBy("match_id")
        .select("p_home", "p_draw", "p_away")
        .collect()
    )
    assert actual == [
        pytest.approx(tuple(outcome_probs.values())),
        (0, 0, 1),
        (0, 1, 0),
    ]


def test_batching_shots_of_large_matches_preserves_probabilities(spark, awkward):
    data = Dataset(spark, awkward)
    batched_df = compute_expected_points(data.headers, data.events, max_chances=3)
    assert_rows_equal(
        batched_df,
        rows(compute_expected_points(data.headers, data.events)),
        tolerance=1e-12,
    )


def test_pass_gaining_exactly_ten_is_progressive(spark):
    event_rows = [
        make_event(1, 8, "pass", "complete", recipient_id=9, x=6.4),
        make_event(2, 24, "tackle", "lost"),
        make_event(3, 9, "dribble", None, x=16.4),
    ]
    headers, _, events = match_tables(
        spark, [header(1)], events=with_match_id(1, *event_rows)
    )
    assert 16.4 - 6.4 < 10
    assert sequences.count_progressive_passes(headers, events).select(
        "player_id", "received", "progressive"
    ).collect() == [(8, 1, 1)]


def test_expected_threat_propagates_backward_and_is_zero_when_goal_is_unreachable(
    spark,
):
    event_rows = [
        make_event(1, 8, "pass", "complete", x=50.0),
        make_event(2, 9, "shot", "goal", x=100.0),
        make_event(3, 9, "shot", "saved", x=95.0),
        make_event(4, 24, "pass", "complete", x=5.0),
        make_event(5, 24, "pass", "complete", x=5.0),
        make_event(6, 8, "dribble", "incomplete", x=55.0),
    ]
    headers, _, events = match_tables(
        spark, [header(1)], events=with_match_id(1, *event_rows)
    )
    assert dict(
        zones.compute_expected_threat(headers, events)
        .select("zone_x", "threat")
        .collect()
    ) == {0: 0, 5: 0.25, 9: 0.5}


def test_transfer_components_count_each_linked_team_once(spark):
    player_teams = [(7, team_id) for team_id in range(1, 6)] + [
        (8, 1),
        (8, 2),
        (8, 6),
        (9, 6),
        (9, 7),
        (10, 8),
    ]
    rosters = [
        row
        for n, (player_id, team_id) in enumerate(player_teams)
        for row in with_match_id(n, player(player_id, team_id=team_id))
    ]
    headers, rosters, _ = match_tables(
        spark, map(header, range(len(player_teams))), rosters
    )
    components_df = transfers.find_transfer_components(headers, rosters).orderBy(
        "team_id"
    )
    assert [row.linked_teams for row in components_df.collect()] == [
        5,
        5,
        4,
        4,
        4,
        3,
        1,
        0,
    ]
    assert sorted(
        components_df.select("network_id", "network_teams").distinct().collect()
    ) == [(1, 7), (8, 1)]


def test_linked_team_counts_with_large_overlapping_team_lists(spark):
    rng = random.Random(1)
    teams_per_player = [
        range(0, 120),
        range(80, 190),
        range(170, 200),
        *(rng.sample(range(220), 2) for _ in range(150)),
    ]
    player_teams = [
        (player_id, team_id)
        for player_id, team_ids in enumerate(teams_per_player)
        for team_id in team_ids
    ]
    rosters = [
        row
        for n, (player_id, team_id) in enumerate(player_teams)
        for row in with_match_id(n, player(player_id, team_id=team_id))
    ]
    headers, rosters, _ = match_tables(
        spark, map(header, range(len(player_teams))), rosters
    )
    assert dict(
        transfers.find_transfer_components(headers, rosters)
        .select("team_id", "linked_teams")
        .collect()
    ) == {
        team_id: len(
            {
                linked_id
                for team_ids in teams_per_player
                if team_id in team_ids
                for linked_id in team_ids
            }
        )
        - 1
        for _, team_id in player_teams
    }


def test_constant_style_features_standardize_to_zero(spark):
    passes = [
        make_event(1, player_id, "pass", None, x=0.1 * player_id, y=0.7)
        for player_id in (1, 3)
        for _ in range(49 + player_id)
    ]
    profiles_df = build_style_profiles(
        match_tables(spark, events=[*passes, make_event(1, 5, "shot", None)]).events
    )
    assert sorted(profiles_df.select(*STYLE_FEATURES).collect()) == [
        pytest.approx((sign, 0, 0, 0, 0)) for sign in (-1, 1)
    ]


def test_distinct_player_estimate_beyond_sketch_capacity_is_accurate_and_ignores_duplicates(
    spark,
):
    headers = make_df(
        spark,
        schemas.HEADERS,
        [header(n, match_date=f"2024-0{n + 1}-01") for n in range(3)],
    )
    events = spark.range(300_000).selectExpr(
        "id % 3 AS match_id", "id DIV 2 AS player_id"
    )

    def estimate_players(events_df) -> int:
        sketches_df = sketches.build_monthly_player_sketches(headers, events_df)
        return (
            sketches.estimate_distinct_players(sketches_df)
            .where("level = 'all'")
            .first()
            .players
        )

    assert (
        estimate_players(events)
        == estimate_players(events.union(events).repartition(5))
        == pytest.approx(150_000, rel=0.03)
    )


def test_tracking_summaries_skip_time_gaps_and_position_jumps(spark, tmp_path):
    positions = [
        (1, 0, 60),
        (1, 4, 70),
        (1, 100, 0),
        (1, 101, 90),
        (2, 0, 10),
        (2, 10, 30),
        (77, 0, 0),
    ]
    samples = [
        {"match_id": match_id, "player_id": 9, "clock": clock, "x": x, "y": 50}
        for match_id, clock, x in positions
    ]
    headers, rosters, _ = match_tables(
        spark, [header(1), header(2)], with_match_id(1, player(9))
    )
    summary_df = archive_tracking(
        make_df(spark, schemas.POSITION_SAMPLES, samples),
        headers,
        rosters,
        str(tmp_path),
    )
    assert summary_df.drop("competition", "season").collect() == [
        pytest.approx((9, 2, 90, 6, 2, 14, 31.5, 260 / 6, 50))
    ]
    assert spark.read.parquet(str(tmp_path / "samples")).count() == len(positions)
