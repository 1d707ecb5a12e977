SELECT match_id, player_id, name, competition, match_date, goals, xg, pass_completion_pct, tackle_win_pct, 24 AS n_keys
FROM {player_match_stats}
