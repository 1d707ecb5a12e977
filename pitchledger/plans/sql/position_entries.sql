SELECT match_id, player_id, position, match_date >= '2025-01-01' AS held_out
FROM match_rosters JOIN match_headers USING (match_id) JOIN match_events USING (match_id, player_id)
GROUP BY ALL
HAVING count(*) >= 5
