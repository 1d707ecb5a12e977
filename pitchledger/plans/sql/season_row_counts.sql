SELECT table_name, competition, season, count(*) AS n_rows, count(DISTINCT match_id) AS n_matches
FROM (
    SELECT 'match_headers' AS table_name, match_id FROM match_headers
    UNION ALL SELECT 'match_rosters', match_id FROM match_rosters
    UNION ALL SELECT 'match_events', match_id FROM match_events
)
LEFT JOIN match_headers USING (match_id)
GROUP BY ALL
