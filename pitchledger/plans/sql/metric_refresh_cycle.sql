-- Metrics need a header, so leaving out a match's header leaves out the match.
WITH deleted AS (SELECT match_id FROM {delete_matches} WHERE removed),
never_restored AS (SELECT * FROM deleted ANTI JOIN match_exports USING (match_id)),
sizes AS (
    SELECT 'stored' AS state, * FROM {metric_sizes}
    UNION ALL (
        WITH match_headers AS (SELECT * FROM main.match_headers ANTI JOIN deleted USING (match_id))
        SELECT 'pruned', * FROM {metric_sizes}
    )
    UNION ALL (
        WITH match_headers AS (SELECT * FROM {merged_headers} ANTI JOIN never_restored USING (match_id)),
             match_rosters AS {merged_rosters}, match_events AS {merged_events}
        SELECT 'merged', * FROM {metric_sizes}
    )
),
runs (run_no, rebuilt, state) AS (
    VALUES (1, true, 'stored'), (2, false, 'stored'), (3, (SELECT count(*) > 0 FROM deleted), 'pruned'),
           (4, false, 'pruned'), (5, true, 'merged')
)
SELECT run_no, rebuilt, match_rows, season_rows, goals FROM runs JOIN sizes USING (state)
