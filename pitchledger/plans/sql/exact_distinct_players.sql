SELECT CASE grouping(competition, season) WHEN 0 THEN 'season' WHEN 1 THEN 'competition' ELSE 'all' END AS level,
       competition, season, count(*) AS n_events, count(DISTINCT player_id) AS players
FROM match_events JOIN match_headers USING (match_id)
GROUP BY ROLLUP (competition, season)
HAVING count(*) > 0
