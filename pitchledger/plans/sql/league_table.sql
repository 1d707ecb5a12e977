WITH teams AS (
    SELECT competition, season, team_id, last(team_name ORDER BY match_date, match_id) AS team_name,
           count(*) AS played,
           count(*) FILTER (scored > conceded) AS won,
           count(*) FILTER (scored = conceded) AS drawn,
           count(*) FILTER (scored < conceded) AS lost,
           sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against, 3 * won + drawn AS points
    FROM {team_results}
    GROUP BY competition, season, team_id
)
SELECT *, rank() OVER (
           PARTITION BY competition, season ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC
       )::INT AS place
FROM teams
