SELECT match_id,
       count(DISTINCT event_id) FILTER (type = 'shot' AND outcome = 'goal' AND team_id = home_team_id) AS home_goals,
       count(DISTINCT event_id) FILTER (type = 'shot' AND outcome = 'goal' AND team_id = away_team_id) AS away_goals,
       max(60 * minute + second) AS last_second,
       home_goals = score_home AND away_goals = score_away AS agrees
FROM match_events JOIN match_headers USING (match_id)
WHERE event_id IS NOT NULL
GROUP BY match_id, score_home, score_away
