SELECT row_number() OVER (ORDER BY pass_completion_pct DESC, player_id, competition, season, name)::INT AS place,
       name, competition, season, passes, completed, pass_completion_pct
FROM {leaderboard_candidates}
WHERE passes >= 30
ORDER BY place
LIMIT 10
