SELECT team_id, type, least(floor(x / 10), 9)::INT AS zone_x, least(floor(y / 10), 9)::INT AS zone_y,
       count(*) AS n_events, count(*) FILTER (outcome IN ('complete', 'goal', 'won')) AS successes,
       count(DISTINCT player_id) AS players, count(*) / any_value(of_this_type) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY team_id, type) AS of_this_type FROM match_events)
WHERE type IS NOT NULL
GROUP BY ALL
