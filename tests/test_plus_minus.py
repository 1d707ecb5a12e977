"""Check that plus-minus ratings stay exact on skewed data, where one synthetic club plays in every match."""

import numpy as np

from pitchledger.distributed import sparse
from pitchledger.operators import plus_minus
from tests.builders import header, with_match_id, match_tables, player
from tests.compare import assert_rows_equal

NUM_MATCHES = 240
# Three regular home players, one regular away player and one away player with few appearances.
PLAYER_IDS = (1, 2, 3, 21, 22)


def test_ratings_match_dense_solution_on_skewed_data(spark, monkeypatch):
    rng = np.random.default_rng(1)
    minutes = rng.integers(1, 91, (NUM_MATCHES, len(PLAYER_IDS))) * [1, 1, 1, -1, -1]
    minutes[20:, -1] = minutes[::3, 0] = 0
    goals = rng.integers(5, size=NUM_MATCHES)
    headers = [
        header(match_id, score_home=int(goals[match_id]))
        for match_id in range(NUM_MATCHES)
    ]
    rosters = [
        entry
        for match_id, row in enumerate(minutes.tolist())
        for entry in with_match_id(
            match_id,
            *(
                player(player_id, minutes=abs(mins))
                for player_id, mins in zip(PLAYER_IDS, row)
            )
        )
    ]
    monkeypatch.setattr(sparse, "ENTRIES_PER_BUCKET", 500)
    monkeypatch.setattr(plus_minus, "APPEARANCES_PER_LOT", 100)
    actual_df = plus_minus.compute_player_plus_minus(
        *match_tables(spark, headers, rosters)[:2]
    )

    design = np.c_[minutes / 90, np.ones(NUM_MATCHES)]
    *ratings, advantage = np.linalg.solve(
        design.T @ design + np.diag([10] * len(PLAYER_IDS) + [0]), design.T @ goals
    )
    expected = [
        {
            "player_id": player_id,
            "matches": int(np.count_nonzero(minutes_played)),
            "minutes": int(minutes_played.sum()),
        }
        | {"rating": rating, "home_advantage": advantage}
        for player_id, minutes_played, rating in zip(
            PLAYER_IDS, abs(minutes.T), ratings
        )
    ]
    assert_rows_equal(actual_df, expected, tolerance=1e-4)
