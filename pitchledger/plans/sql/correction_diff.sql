WITH new_events AS (SELECT match_id, unnest(events, recursive := true) FROM {latest_exports}),
new_players AS (SELECT match_id, unnest(players, recursive := true) FROM {latest_exports}),
pairs AS (
    SELECT match_id, 'event' AS kind, event_id AS id, old.match_id IS NULL AS added, new.match_id IS NULL AS removed,
           old IS DISTINCT FROM new AS differs
    FROM match_events old FULL JOIN new_events new USING (match_id, event_id)
    UNION ALL
    SELECT match_id, 'player', player_id, old.match_id IS NULL, new.match_id IS NULL, old IS DISTINCT FROM new
    FROM match_rosters old FULL JOIN new_players new USING (match_id, player_id)
)
SELECT match_id, old != new AS header_changed,
       (old.score_home, old.score_away) != (new.score_home, new.score_away) AS score_changed,
       count(DISTINCT id) FILTER (kind = 'event' AND added) AS events_added,
       count(DISTINCT id) FILTER (kind = 'event' AND removed) AS events_removed,
       count(DISTINCT id) FILTER (kind = 'event' AND differs AND NOT added AND NOT removed) AS events_changed,
       count(DISTINCT id) FILTER (kind = 'player' AND added) AS players_added,
       count(DISTINCT id) FILTER (kind = 'player' AND removed) AS players_removed,
       count(DISTINCT id) FILTER (kind = 'player' AND differs AND NOT added AND NOT removed) AS players_changed
FROM (SELECT * EXCLUDE (corrected) FROM match_headers) old
JOIN (SELECT * EXCLUDE (corrected) FROM {exported_headers}) new USING (match_id)
LEFT JOIN pairs USING (match_id)
GROUP BY ALL
