SELECT row_number() OVER (ORDER BY goals DESC, xg DESC, player_id, competition, season, name)::INT AS place,
       name, competition, season, goals, xg, goals_minus_xg, matches
FROM {leaderboard_candidates}
WHERE goals >= 1
ORDER BY place
LIMIT 10
