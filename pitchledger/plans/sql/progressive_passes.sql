WITH attempts AS (
    SELECT *, outcome = 'complete' AND next.team_id = team_id AND next.player_id = recipient_id AS arrived
    FROM {on_ball_events}
    WHERE type = 'pass'
)
SELECT player_id, competition, season, count(*) AS passes,
       count(*) FILTER (arrived) AS received,
       count(*) FILTER (arrived AND next.x::DECIMAL(18, 12) >= x::DECIMAL(18, 12) + 10) AS progressive,
       count(*) FILTER (arrived AND x <= 200 / 3 AND next.x > 200 / 3) AS into_final_third,
       count(*) FILTER (x > 200 / 3) AS final_third_passes,
       count(*) FILTER (x > 200 / 3 AND outcome = 'complete') AS final_third_completed
FROM attempts JOIN match_headers USING (match_id)
GROUP BY ALL
