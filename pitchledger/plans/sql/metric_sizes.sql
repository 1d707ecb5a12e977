SELECT count(*) AS match_rows, count(DISTINCT (player_id, competition, season)) AS season_rows,
       coalesce(sum(goals), 0)::BIGINT AS goals
FROM {player_match_stats}
