"""Check iterative and approximate results against dense linear algebra, exhaustive search and exact counts."""

from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest

from pitchledger.operators import passing
from pitchledger.plans import analysis, learning, serving
from pitchledger.plans.sql import statement
from tests.builders import make_event, header, with_match_id, write_dataset
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    rows,
    run_sql,
    get_sql_rows,
    table,
)


def group_rows(records: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for record in records:
        groups[tuple(record[key] for key in keys)].append(record)
    return groups


def compute_style_profiles(folder: str) -> dict[int, np.ndarray]:
    traits = run_sql(folder, statement("style_traits")).to_pydict()
    if not traits["player_id"]:
        return {}
    values = np.array(traits["traits"])
    return dict(
        zip(traits["player_id"], (values - values.mean(axis=0)) / values.std(axis=0))
    )


def compute_result_probabilities(folder: str) -> list[dict]:
    shots = group_rows(
        [
            e
            for e in table(folder, "match_events")
            if e["type"] == "shot" and e["xg"] is not None
        ],
        "match_id",
        "team_id",
    )
    expected = []
    for match in table(folder, "match_headers"):
        goal_probs = []
        for side in ("home_team_id", "away_team_id"):
            goal_probs.append(np.ones(1))
            for shot in shots[match["match_id"], match[side]]:
                goal_probs[-1] = np.convolve(
                    goal_probs[-1], [1 - shot["xg"], shot["xg"]]
                )
        score_probs = np.outer(*goal_probs)
        home = np.tril(score_probs, -1).sum()
        draw = np.trace(score_probs)
        away = np.triu(score_probs, 1).sum()
        expected.append(
            {
                "match_id": match["match_id"],
                "p_home": home,
                "p_draw": draw,
                "p_away": away,
            }
            | {"home_points": 3 * home + draw, "away_points": 3 * away + draw}
        )
    return expected


def test_expected_points(spark, dataset):
    actual = rows(analysis.expected_points(spark, dataset))
    expected = compute_result_probabilities(dataset)
    assert_rows_equal(actual, expected, tolerance=1e-12)

    def get_zero_probability_outcomes(results: list[dict]) -> set:
        return {
            (row["match_id"], name)
            for row in results
            for name in ("p_home", "p_draw", "p_away")
            if row[name] == 0
        }

    assert get_zero_probability_outcomes(actual) == get_zero_probability_outcomes(
        expected
    )


def compute_dense_centralities(dataset: str) -> list[dict]:
    expected = []
    for (season, team_id), edges in group_rows(
        get_sql_rows(dataset, "pass_network"), "season", "team_id"
    ).items():
        players = sorted(
            {
                edge[endpoint]
                for edge in edges
                for endpoint in ("player_id", "recipient_id")
            }
        )
        size = len(players)
        passes = np.zeros((size, size))
        for edge in edges:
            passes[
                players.index(edge["player_id"]), players.index(edge["recipient_id"])
            ] = edge["passes"]
        transition_matrix = np.array(
            [
                row / row.sum() if row.any() else np.full(size, 1 / size)
                for row in passes
            ]
        )
        ranks = np.linalg.solve(
            np.eye(size) - 0.85 * transition_matrix.T, np.full(size, 0.15 / size)
        )
        expected += [
            {
                "season": season,
                "team_id": team_id,
                "player_id": player_id,
                "centrality": ranks[i],
            }
            | {
                "passes_made": int(passes[i].sum()),
                "passes_received": int(passes[:, i].sum()),
            }
            for i, player_id in enumerate(players)
        ]
    return expected


def test_pass_centrality(spark, dataset):
    assert_rows_equal(
        analysis.pass_centrality(spark, dataset), compute_dense_centralities(dataset)
    )


def test_pass_centrality_when_graph_exceeds_task_edge_limit(
    spark, tmp_path, monkeypatch
):
    pairs = [
        (a, b) for a in range(1, 19) for b in range(1, 20) for _ in range(1 + a * b % 2)
    ] + [(24, 25)]
    passes = [
        make_event(1, passer, "pass", "complete", recipient_id=recipient)
        for passer, recipient in pairs
    ]
    folder = write_dataset(
        tmp_path, match_headers=[header(1)], match_events=with_match_id(1, *passes)
    )
    monkeypatch.setattr(
        passing, "pagerank", partial(passing.pagerank, max_task_edges=10)
    )
    assert_rows_equal(
        analysis.pass_centrality(spark, folder), compute_dense_centralities(folder)
    )


def test_expected_threat_and_action_values(spark, dataset):
    def get_zone(action: dict) -> tuple[int, int]:
        return min(int(action["x"] // 10), 9), min(int(action["y"] // 10), 9)

    def is_move(action: dict) -> bool:
        return (
            action["outcome"] == "complete"
            and action["next"]
            and action["next"]["team_id"] == action["team_id"]
        )

    sql = f"SELECT e.*, competition, season FROM ({statement('on_ball_events')}) e JOIN match_headers USING (match_id)"
    expected, totals = [], defaultdict(Counter)
    for (competition,), events in group_rows(
        run_sql(dataset, sql).to_pylist(), "competition"
    ).items():
        actions, goals, moves = (
            np.zeros((10, 10), int),
            np.zeros((10, 10), int),
            np.zeros((10,) * 4, int),
        )
        for action in events:
            actions[get_zone(action)] += 1
            goals[get_zone(action)] += action["outcome"] == "goal"
            if is_move(action):
                moves[get_zone(action) + get_zone(action["next"])] += 1
        threat = np.zeros((10, 10))
        for _ in range(1000):
            threat = (goals + np.tensordot(moves, threat)) / actions.clip(1)
        for action in events:
            key, start_xt = (
                action["player_id"],
                competition,
                action["season"],
            ), threat[get_zone(action)]
            if is_move(action):
                totals[key].update(
                    {
                        "moves": 1,
                        f"{action['type']}_value": threat[get_zone(action["next"])]
                        - start_xt,
                    }
                )
            if action["outcome"] == "incomplete":
                totals[key].update({"turnovers": 1, "turnover_cost": start_xt})
        expected += [
            {
                "competition": competition,
                "zone_x": x,
                "zone_y": y,
                "threat": threat[x, y],
            }
            | {
                "actions": int(actions[x, y]),
                "goals": int(goals[x, y]),
                "moves": int(moves[x, y].sum()),
            }
            for x, y in np.argwhere(actions).tolist()
        ]
    actual = rows(analysis.expected_threat(spark, dataset))
    assert_rows_equal(actual, expected)
    assert sum(row["threat"] == 0 for row in actual) == sum(
        row["threat"] == 0 for row in expected
    )
    metric_cols = ("moves", "turnovers", "pass_value", "dribble_value", "turnover_cost")
    assert_rows_equal(
        analysis.player_action_values(spark, dataset),
        (
            dict(zip(("player_id", "competition", "season"), key))
            | {
                name: sums[name] if name in metric_cols[:2] else float(sums[name])
                for name in metric_cols
            }
            for key, sums in totals.items()
        ),
    )


@pytest.mark.costly
def test_player_plus_minus(spark, dataset):
    rosters = group_rows(table(dataset, "match_rosters"), "match_id")
    samples = []
    for match in table(dataset, "match_headers"):
        signs = {match["home_team_id"]: 1, match["away_team_id"]: -1}
        minutes = {
            entry["player_id"]: signs[entry["team_id"]] * entry["minutes"]
            for entry in rosters[match["match_id"],]
            if entry["player_id"] is not None
            and entry["minutes"]
            and entry["team_id"] in signs
        }
        if min(minutes.values(), default=0) < 0 < max(minutes.values()):
            samples.append((minutes, match["score_home"] - match["score_away"]))
    players = sorted({player_id for minutes, _ in samples for player_id in minutes})
    design = np.array(
        [
            [*(minutes.get(player_id, 0) for player_id in players), 90]
            for minutes, _ in samples
        ]
        or [[90]]
    )
    normal_matrix = design.T @ design / 90**2 + np.diag([10] * len(players) + [0])
    *ratings, advantage = np.linalg.solve(
        normal_matrix, design.T @ ([margin for _, margin in samples] or [0]) / 90
    )
    expected = [
        {
            "player_id": player_id,
            "matches": int(np.count_nonzero(minutes_played)),
            "minutes": int(minutes_played.sum()),
        }
        | {"rating": rating, "home_advantage": advantage}
        for player_id, minutes_played, rating in zip(players, abs(design.T), ratings)
    ]
    assert_rows_equal(
        analysis.player_plus_minus(spark, dataset), expected, tolerance=1e-4
    )


def test_team_elo(spark, dataset):
    results = [
        row | {"month": row["match_date"][:7]}
        for row in get_sql_rows(dataset, "team_results")
    ]
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for (month,), month_results in sorted(group_rows(results, "month").items()):
        prior = ratings.copy()
        for (team_id,), matches in group_rows(month_results, "team_id").items():
            observed = [
                (np.sign(match["scored"] - match["conceded"]) + 1) / 2
                for match in matches
            ]
            predicted = [
                1 / (1 + 10 ** ((prior[match["opponent_id"]] - prior[team_id]) / 400))
                for match in matches
            ]
            ratings[team_id] += 40 * (np.mean(observed) - np.mean(predicted))
            expected.append(
                {"team_id": team_id, "match_month": month, "matches": len(matches)}
                | {"rating_before": prior[team_id], "rating_after": ratings[team_id]}
            )
    assert_rows_equal(analysis.team_elo(spark, dataset), expected, tolerance=1e-12)


def test_team_strengths(spark, dataset):
    expected = []
    for (season,), results in group_rows(
        get_sql_rows(dataset, "team_results"), "season"
    ).items():
        teams = sorted({row["team_id"] for row in results})
        colley_matrix, outcomes = 2 * np.eye(len(teams)), np.zeros((len(teams), 3), int)
        for row in results:
            team_idx = teams.index(row["team_id"])
            colley_matrix[team_idx, [team_idx, teams.index(row["opponent_id"])]] += (
                1,
                -1,
            )
            outcomes[team_idx] += (
                1,
                row["scored"] > row["conceded"],
                row["scored"] < row["conceded"],
            )
        ratings = np.linalg.solve(
            colley_matrix, 1 + (outcomes[:, 1] - outcomes[:, 2]) / 2
        )
        expected += [
            {
                "season": season,
                "team_id": team_id,
                "played": played,
                "won": won,
                "lost": lost,
                "rating": rating,
            }
            for team_id, (played, won, lost), rating in zip(
                teams, outcomes.tolist(), ratings
            )
        ]
    assert_rows_equal(analysis.team_strengths(spark, dataset), expected)


def test_similar_players(spark, dataset):
    profiles = compute_style_profiles(dataset)
    expected = []
    for player_id, profile in profiles.items():
        nearest = sorted(
            (np.linalg.norm(profile - other), key)
            for key, other in profiles.items()
            if key != player_id
        )
        expected += [
            {
                "player_id": player_id,
                "neighbour_no": rank,
                "neighbour_id": neighbour_id,
                "distance": distance,
            }
            for rank, (distance, neighbour_id) in enumerate(nearest[:5], 1)
        ]
    assert_rows_equal(analysis.similar_players(spark, dataset), expected)


def test_player_role_clusters(spark, dataset):
    profiles = compute_style_profiles(dataset)
    actual = rows(learning.player_role_clusters(spark, dataset))
    assert sorted(row["player_id"] for row in actual) == sorted(profiles)
    assert {row["role"] for row in actual} <= set(range(6))
    for members in group_rows(actual, "role").values():
        points = np.array([profiles[row["player_id"]] for row in members])
        distances = np.linalg.norm(points - points.mean(axis=0), axis=1)
        assert [row["distance"] for row in members] == pytest.approx(
            distances, abs=1e-9
        )
    if len(profiles) >= 200:
        assert sum(row["distance"] ** 2 for row in actual) <= 0.35 * sum(
            point @ point for point in profiles.values()
        )


def test_xg_quantiles(spark, dataset):
    shots = {
        (row["competition"], row["season"]): np.array(row["xg"])
        for row in get_sql_rows(dataset, "xg_per_season")
    }
    actual = group_rows(
        rows(analysis.xg_quantiles(spark, dataset).orderBy("pct")),
        "competition",
        "season",
    )
    assert actual.keys() == shots.keys()
    for key, quantiles in actual.items():
        assert [quantile["pct"] for quantile in quantiles] == [10, 25, 50, 75, 90, 99]
        assert [quantile["xg"] for quantile in quantiles] == sorted(
            quantile["xg"] for quantile in quantiles
        )
        for quantile in quantiles:
            assert quantile["shots"] == len(shots[key]) and quantile["xg"] in shots[key]
            assert 100 * np.mean(shots[key] < quantile["xg"]) <= quantile["pct"] + 1
            assert 100 * np.mean(shots[key] <= quantile["xg"]) >= quantile["pct"] - 1


def test_distinct_player_counts_are_exact_below_sketch_capacity(spark, dataset):
    assert_matches_sql(
        serving.distinct_players(spark, dataset), dataset, "exact_distinct_players"
    )
