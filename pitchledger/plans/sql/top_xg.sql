SELECT row_number() OVER (ORDER BY xg DESC, player_id, competition, season, name)::INT AS place,
       name, competition, season, xg, goals, shots
FROM {leaderboard_candidates}
WHERE shots >= 3
ORDER BY place
LIMIT 10
