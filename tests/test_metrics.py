"""Tests for player metrics and leaderboards, using matches small enough to verify by hand."""

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from pitchledger import schemas
from pitchledger.functions.events import XG_LIMB_SUMS
from pitchledger.functions.expressions import named_columns
from pitchledger.functions.fixed_point import (
    to_decimal,
    from_limbs,
    percentage,
    round_fixed_point,
    round_decimal,
    to_fixed_point,
)
from pitchledger.operators import competitions, leaderboards, matches
from pitchledger.operators.metrics import (
    count_player_events,
    player_match_stats,
    player_season_stats,
)
from tests.builders import make_event, header, with_match_id, match_tables, player
from tests.compare import get_physical_plan, rows


@pytest.fixture(scope="module")
def tables(spark):
    headers = [
        header(1, score_home=2),
        header(2),
        header(3, match_date="2024-08-01", corrected=True),
    ]
    rosters = [
        *with_match_id(
            1, player(9), player(8, minutes=29), player(24, minutes=0), player(None)
        ),
        *with_match_id(
            2, player(9, name="Renamed", team_id=2, minutes=30), player(24, minutes=30)
        ),
        *with_match_id(3, player(9, minutes=60)),
        *with_match_id(77, player(9)),
    ]
    events = [
        *with_match_id(
            1,
            make_event(1, 9, "shot", "goal", xg=0.1),
            make_event(2, 9, "shot", "saved", xg=0.20005),
            make_event(3, 9, "shot", None),
        ),
        *with_match_id(
            1,
            make_event(4, 8, "pass", "complete"),
            make_event(4, 8, "pass", "complete"),
            make_event(5, 8, "pass", None),
        ),
        *with_match_id(
            1,
            make_event(6, 8, "dribble", "complete"),
            make_event(7, 8, "foul", "won"),
            make_event(8, 8, None, "complete"),
        ),
        *with_match_id(1, make_event(9, 15, "shot", "goal", xg=0.9)),
        *with_match_id(
            2,
            make_event(1, 24, "tackle", "won"),
            *(make_event(n, 24, "tackle", "lost") for n in range(2, 17)),
        ),
        *with_match_id(2, make_event(20, 9, "shot", "goal", xg=0.3, team_id=5)),
    ]
    return match_tables(spark, headers, rosters, events)


@pytest.fixture(scope="module")
def match_stats(tables):
    return player_match_stats(*tables)


def has_expected_values(row: dict, **expected) -> bool:
    assert {name: row[name] for name in expected} == expected
    return True


def test_match_metrics(match_stats):
    stats = {(row["match_id"], row["player_id"]): row for row in rows(match_stats)}
    assert match_stats.dtypes == [
        (field.name, field.dataType.simpleString())
        for field in schemas.PLAYER_MATCH_STATS
    ]
    assert sorted(stats) == [(1, 8), (1, 9), (1, 24), (2, 9), (2, 24), (3, 9)]
    assert has_expected_values(
        stats[1, 9], goals=1, shots=3, shots_on_target=2, xg=0.3001, goals_minus_xg=0.7
    )
    assert has_expected_values(
        stats[1, 8],
        passes=3,
        passes_completed=2,
        pass_completion_pct=66.7,
        dribbles_completed=1,
        fouls_won=1,
    )
    assert has_expected_values(
        stats[1, 24], shots=0, xg=0.0, pass_completion_pct=None, tackle_win_pct=None
    )
    assert has_expected_values(
        stats[2, 24], tackles=16, tackles_won=1, tackle_win_pct=6.3
    )


def test_season_metrics_use_latest_player_attributes_and_require_30_minutes_for_rates(
    match_stats,
):
    stats = {row["player_id"]: row for row in rows(player_season_stats(match_stats))}
    assert has_expected_values(
        stats[9],
        name="Renamed",
        team_id=2,
        matches_played=3,
        minutes=180,
        goals=2,
        xg=0.6,
    )
    assert has_expected_values(
        stats[9],
        goals_minus_xg=1.4,
        shot_conversion_pct=50.0,
        goals_per90=1.0,
        xg_per90=0.3,
    )
    assert has_expected_values(
        stats[8], minutes=29, goals_per90=None, shot_conversion_pct=None
    )
    assert has_expected_values(
        stats[24], matches_played=2, minutes=30, tackles_won_per90=3.0
    )


def test_top_scorers_ranks_renamed_player_separately_and_breaks_ties_by_name(
    match_stats,
):
    leaderboard_df = leaderboards.top_scorers(match_stats).select(
        "place", "name", "goals", "xg", "matches"
    )
    assert leaderboard_df.collect() == [
        (1, "Player 9", 1, 0.3, 2),
        (2, "Renamed", 1, 0.3, 1),
    ]
    assert leaderboards.top_scorers(match_stats, limit=1).count() == 1


def test_minimum_thresholds_are_inclusive_and_exclude_players_without_attempts(
    match_stats,
):
    def get_names(leaderboard_df) -> list[str]:
        return [row.name for row in leaderboard_df.collect()]

    assert get_names(leaderboards.top_xg(match_stats)) == ["Player 9"]
    assert get_names(leaderboards.top_xg(match_stats, min_shots=4)) == []
    assert get_names(leaderboards.best_pass_completion(match_stats)) == []
    assert get_names(leaderboards.best_pass_completion(match_stats, min_passes=0)) == [
        "Player 8"
    ]
    assert get_names(leaderboards.top_tacklers(match_stats, min_tackles=0)) == [
        "Player 24"
    ]


def test_reconciliation_counts_unrostered_scorers_and_ignores_unknown_teams(tables):
    report_df = matches.reconciliation_report(tables.headers, tables.events)
    assert report_df.select(
        "match_id", "events_home_goals", "reconciles"
    ).collect() == [(1, 2, True), (2, 0, True), (3, 0, True)]


def test_match_summary(tables):
    def get_summary(match_id):
        return (
            matches.match_summary(tables.headers, tables.events, match_id)
            .select("result", "corrected", "events")
            .collect()
        )

    assert get_summary(1) == [("Harbour Town 2-0 Hill Rovers", False, 10)]
    assert get_summary(3) == [("Harbour Town 0-0 Hill Rovers", True, 0)]
    assert get_summary(77) == []
    with pytest.raises(ValueError, match="match id"):
        get_summary(None)


def test_fixed_point_rounding_equals_decimal_arithmetic(spark):
    def round_half_up(value: Decimal, digits: int) -> float:
        return float(value.quantize(Decimal(10) ** -digits, ROUND_HALF_UP))

    cases_df = spark.range(160_000).selectExpr(
        "id % 400 AS a", "id DIV 400 + 1 AS b", "id - 80000 AS n"
    )
    decimal_expr = to_decimal("n / 1e5")
    fixed_point_expr = to_fixed_point("n / 1e4")
    for a, b, n, pct, rounded_2dp, rounded_4dp, rounded_3dp in cases_df.selectExpr(
        "*",
        percentage("a", "b"),
        round_decimal(decimal_expr, 2),
        round_decimal(decimal_expr, 4),
        round_fixed_point(fixed_point_expr, 3),
    ).collect():
        assert pct == round_half_up(Decimal(100 * a) / b, 1)
        assert (rounded_2dp, rounded_4dp) == (
            round_half_up(Decimal(n) / 10**5, 2),
            round_half_up(Decimal(n) / 10**5, 4),
        )
        assert rounded_3dp == round_half_up(Decimal(n) / 10**4, 3)


def test_shot_xg_is_used_at_full_precision(spark):
    shots = [
        make_event(1, 9, "shot", "saved", xg=0.12344999999),
        make_event(2, 8, "shot", "goal", xg=0.8999999999999999),
    ]
    shots.append(make_event(3, 7, "shot", "goal", xg=0.12345000000000002))
    input_tables = match_tables(
        spark,
        [header(1)],
        with_match_id(1, *map(player, (7, 8, 9))),
        with_match_id(1, *shots),
    )
    stats_df = player_match_stats(*input_tables).select(
        "player_id", "xg", "goals_minus_xg"
    )
    assert sorted(stats_df.collect()) == [
        (7, 0.1235, 0.8765),
        (8, 0.9, 0.1),
        (9, 0.1234, -0.1234),
    ]
    bands_df = competitions.compute_xg_calibration(
        input_tables.headers, input_tables.events
    ).select("band", "shots")
    assert sorted(bands_df.collect()) == [(1, 2), (8, 1)]


@pytest.mark.parametrize("partitions", [2, 7])
def test_large_xg_sum_is_exact_regardless_of_partitioning(spark, partitions):
    shots_df = spark.range(1_200_000, numPartitions=partitions).selectExpr(
        "1 AS match_id",
        "9 AS player_id",
        "'shot' AS type",
        "'goal' AS outcome",
        "0.99999999977D AS xg",
    )
    assert count_player_events(shots_df).first().xg == 1_199_999.999724


def test_match_xg_is_summed_as_integers_and_equals_decimal_arithmetic(spark):
    rng = random.Random(3)
    xg_by_player = [
        [0.00004999999999999, 1e-17],
        [0.00004999999999999, 9e-18],
        [0.00005, 1e-24],
        [0.00005, -1e-24],
        [-0.00005],
    ]
    xg_by_player += [
        [round(rng.random(), rng.choice([2, 5, 5, 8, 9, 17])) for _ in range(n % 4)]
        for n in range(2_000)
    ]
    shots = [
        make_event(1, player_id, "shot", "goal", xg=xg)
        for player_id, values in enumerate(xg_by_player)
        for xg in values
    ]
    input_tables = match_tables(
        spark,
        [header(1)],
        with_match_id(1, *map(player, range(len(xg_by_player)))),
        with_match_id(1, *shots),
    )
    stats_df = player_match_stats(*input_tables)
    assert "isEmpty" not in get_physical_plan(
        stats_df
    ), "only a sum of decimals has such a buffer"
    for row in rows(stats_df):
        player_xg = sum(
            (Decimal(repr(xg)) for xg in xg_by_player[row["player_id"]]), Decimal(0)
        )
        expected = [
            float(value.quantize(Decimal("1e-4"), ROUND_HALF_UP))
            for value in (player_xg, row["goals"] - player_xg)
        ]
        assert [row["xg"], row["goals_minus_xg"]] == expected
    total_xg = (
        input_tables.events.agg(*named_columns(**XG_LIMB_SUMS))
        .selectExpr(from_limbs("xg"))
        .first()[0]
    )
    assert total_xg == sum(Decimal(repr(shot["xg"])) for shot in shots)
