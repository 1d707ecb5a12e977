SELECT competition, season, count(*) AS matches, (sum(score_home) + sum(score_away))::BIGINT AS total_goals
FROM match_headers
GROUP BY ALL
ORDER BY ALL
