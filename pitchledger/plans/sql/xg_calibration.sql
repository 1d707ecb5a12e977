SELECT competition, least(floor(xg::VARCHAR::DECIMAL(30, 24) * 10), 9)::INT AS band,
       count(*) AS shots, count(*) FILTER (outcome = 'goal') AS goals, avg(xg) AS mean_xg,
       avg((outcome = 'goal')::INT) AS goal_rate, avg((xg - (outcome = 'goal')::INT) ** 2) AS brier
FROM match_events JOIN match_headers USING (match_id)
WHERE type = 'shot' AND outcome IS NOT NULL AND xg IS NOT NULL
GROUP BY ALL
