SELECT CASE WHEN grouping(competition) = 1 THEN 'all'
            WHEN grouping(season) = 1 THEN 'competition'
            WHEN grouping(team_id) = 1 THEN 'season'
            ELSE 'team' END AS level,
       competition, season, team_id, count(DISTINCT match_id) AS matches, count(DISTINCT player_id) AS players,
       sum(minutes)::BIGINT AS minutes, sum(goals)::BIGINT AS goals, sum(shots)::BIGINT AS shots, sum(xg) AS xg,
       100 * sum(passes_completed) / nullif(sum(passes), 0) AS pass_completion_pct
FROM {player_match_stats}
GROUP BY ROLLUP (competition, season, team_id)
HAVING count(*) > 0
