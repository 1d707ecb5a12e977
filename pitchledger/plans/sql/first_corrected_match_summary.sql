SELECT match_id, competition, season, match_date,
       printf('%s %d-%d %s', home_team_name, score_home, score_away, away_team_name) AS result,
       corrected, count(minute) AS events
FROM (SELECT * FROM match_headers ORDER BY corrected DESC, match_id LIMIT 1)
LEFT JOIN match_events USING (match_id)
GROUP BY ALL
