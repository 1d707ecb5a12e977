WITH owned AS (
    SELECT DISTINCT match_id,
           match_id NOT IN (SELECT match_id FROM load_manifest JOIN archive_listing USING (source_path)) AS removed
    FROM load_manifest
    WHERE is_owner
)
SELECT *,
       (SELECT count(*) FROM main.match_headers t WHERE t.match_id = owned.match_id AND NOT removed) AS n_headers,
       (SELECT count(*) FROM main.match_rosters t WHERE t.match_id = owned.match_id AND NOT removed) AS n_players,
       (SELECT count(*) FROM main.match_events t WHERE t.match_id = owned.match_id AND NOT removed) AS n_events
FROM owned
