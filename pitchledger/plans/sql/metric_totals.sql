WITH stored AS (
    SELECT 'player_match_stats' AS table_name, * FROM {player_match_stats}
    UNION ALL BY NAME
    SELECT 'player_season_stats' AS table_name, * FROM {player_season_stats}
)
SELECT table_name, count(player_id) AS n_rows, count(DISTINCT player_id) AS players,
       coalesce(sum(minutes), 0)::BIGINT AS minutes, coalesce(sum(goals), 0)::BIGINT AS goals,
       coalesce(sum(passes), 0)::BIGINT AS passes, coalesce(sum(xg), 0) AS xg
FROM (VALUES ('player_match_stats'), ('player_season_stats')) names (table_name)
LEFT JOIN stored USING (table_name)
GROUP BY table_name
