WITH sides AS (
    SELECT match_id, 'home' AS side, home_team_id AS team_id, away_team_id AS opponent_id,
           score_home AS goals_for, score_away AS goals_against
    FROM match_headers
    UNION ALL
    SELECT match_id, 'away', away_team_id, home_team_id, score_away, score_home FROM match_headers
), counted AS (
    SELECT match_id, side, team_id, opponent_id, goals_for, goals_against,
           count(*) FILTER (type = 'shot') AS shots,
           count(*) FILTER (type = 'pass') AS passes,
           count(*) FILTER (type = 'pass' AND outcome = 'complete') AS passes_completed,
           count(*) FILTER (type = 'tackle' AND outcome = 'won') AS tackles_won,
           coalesce(sum(xg) FILTER (type = 'shot'), 0) AS xg_for
    FROM sides LEFT JOIN match_events USING (match_id, team_id)
    GROUP BY ALL
)
SELECT own.*, other.xg_for AS xg_against, own.passes / nullif(own.passes + other.passes, 0) AS pass_share
FROM counted own JOIN counted other ON own.match_id = other.match_id AND own.side != other.side
