SELECT competition, season, list(xg) AS xg
FROM match_events JOIN match_headers USING (match_id)
WHERE type = 'shot' AND xg IS NOT NULL
GROUP BY ALL
