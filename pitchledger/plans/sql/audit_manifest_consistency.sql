WITH recorded AS (
    SELECT match_id, sum(n_players)::BIGINT AS recorded_players, sum(n_events)::BIGINT AS recorded_events
    FROM load_manifest
    WHERE is_owner
    GROUP BY match_id
), known AS (
    SELECT match_id, season IS NOT NULL AS has_header, recorded_players, recorded_events
    FROM match_headers FULL JOIN recorded USING (match_id)
), compared AS (
    SELECT *, (SELECT count(*) FROM match_rosters t WHERE t.match_id = known.match_id) AS stored_players,
              (SELECT count(*) FROM match_events t WHERE t.match_id = known.match_id) AS stored_events
    FROM known
)
SELECT match_id,
       CASE WHEN NOT has_header THEN 'owned_not_stored'
            WHEN recorded_events IS NULL THEN 'stored_not_owned'
            WHEN recorded_players != stored_players OR recorded_events != stored_events THEN 'counts_differ'
       END AS problem,
       recorded_players, recorded_events, stored_players, stored_events
FROM compared
WHERE problem IS NOT NULL
