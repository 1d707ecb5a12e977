WITH fates AS (
    SELECT match_id,
           CASE WHEN match_id IN (SELECT match_id FROM match_exports) THEN 'merged'
                WHEN match_id IN (SELECT match_id FROM {delete_matches} WHERE removed) THEN 'deleted'
                ELSE 'kept'
           END AS fate
    FROM (
        SELECT match_id FROM main.match_headers UNION SELECT match_id FROM main.match_rosters
        UNION SELECT match_id FROM main.match_events UNION SELECT match_id FROM match_exports
    )
),
stored AS (
    WITH match_headers AS {merged_headers}, match_rosters AS {merged_rosters}, match_events AS {merged_events}
    SELECT match_id, 'headers' AS kind FROM match_headers
    UNION ALL SELECT match_id, 'players' FROM match_rosters
    UNION ALL SELECT match_id, 'events' FROM match_events
    UNION ALL SELECT match_id, 'stats' FROM {player_match_stats}
)
SELECT fates.match_id, fate,
       count(*) FILTER (kind = 'headers') AS disk_headers, count(*) FILTER (kind = 'players') AS disk_players,
       count(*) FILTER (kind = 'events') AS disk_events, count(*) FILTER (kind = 'stats') AS disk_stats
FROM fates LEFT JOIN stored ON stored.match_id IS NOT DISTINCT FROM fates.match_id AND fate != 'deleted'
GROUP BY ALL
