SELECT match_id, competition, season, match_date, home_team_id AS team_id, home_team_name AS team_name,
       away_team_id AS opponent_id, score_home AS scored, score_away AS conceded
FROM match_headers
WHERE home_team_id != away_team_id
UNION ALL
SELECT match_id, competition, season, match_date, away_team_id, away_team_name, home_team_id, score_away, score_home
FROM match_headers
WHERE home_team_id != away_team_id
