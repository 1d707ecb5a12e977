SELECT match_id, row_number() OVER so_far::INT AS shot_no, minute, second, team_id, player_id, outcome,
       count(*) FILTER (outcome = 'goal' AND team_id = home_team_id) OVER so_far AS home_goals,
       count(*) FILTER (outcome = 'goal' AND team_id = away_team_id) OVER so_far AS away_goals,
       coalesce(sum(xg) FILTER (team_id = home_team_id) OVER so_far, 0) AS home_xg,
       coalesce(sum(xg) FILTER (team_id = away_team_id) OVER so_far, 0) AS away_xg
FROM {ordered_events} JOIN match_headers USING (match_id)
WHERE type = 'shot'
WINDOW so_far AS (PARTITION BY match_id ORDER BY play_no)
