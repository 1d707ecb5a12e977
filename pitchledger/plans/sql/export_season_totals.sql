WITH match_events AS (SELECT match_id, unnest(events, recursive := true) FROM {latest_exports})
SELECT player_id, competition, season, count(*) AS matches_played, sum(minutes)::BIGINT AS minutes,
       coalesce(sum(shots), 0)::BIGINT AS shots, coalesce(sum(goals), 0)::BIGINT AS goals,
       coalesce(sum(passes), 0)::BIGINT AS passes, coalesce(sum(xg), 0) AS xg
FROM (SELECT match_id, competition, season, unnest(players, recursive := true) FROM {latest_exports})
LEFT JOIN {player_event_counts} USING (match_id, player_id)
GROUP BY player_id, competition, season
