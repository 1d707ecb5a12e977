SELECT row_number() OVER (
           ORDER BY tackle_win_pct DESC, tackles_won DESC, player_id, competition, season, name
       )::INT AS place,
       name, competition, season, tackles, tackles_won, tackle_win_pct
FROM {leaderboard_candidates}
WHERE tackles >= 10
ORDER BY place
LIMIT 10
