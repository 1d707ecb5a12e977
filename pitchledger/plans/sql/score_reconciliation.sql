SELECT *, events_home_goals = score_home AND events_away_goals = score_away AS reconciles
FROM (
    SELECT match_id, competition,
           score_home, count(*) FILTER (team_id = home_team_id) AS events_home_goals,
           score_away, count(*) FILTER (team_id = away_team_id) AS events_away_goals
    FROM match_headers
    LEFT JOIN (SELECT * FROM match_events WHERE type = 'shot' AND outcome = 'goal') USING (match_id)
    GROUP BY ALL
)
ORDER BY reconciles, match_id
