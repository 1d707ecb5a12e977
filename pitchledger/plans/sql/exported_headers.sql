SELECT match_id, competition, season, match_date,
       home_team.team_id AS home_team_id, home_team.name AS home_team_name,
       away_team.team_id AS away_team_id, away_team.name AS away_team_name,
       score.home AS score_home, score.away AS score_away, corrected IS TRUE AS corrected
FROM {latest_exports}
