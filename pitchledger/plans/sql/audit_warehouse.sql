WITH owned AS (SELECT DISTINCT match_id FROM load_manifest WHERE is_owner),
checks (check_name, violations, ids) AS (
    SELECT 'no_data', (count(*) = 0)::BIGINT, NULL::BIGINT[] FROM match_events
    UNION ALL
    SELECT 'score_mismatch', count(*), min(match_id, 10) FROM {score_reconciliation} WHERE NOT reconciles
    UNION ALL
    SELECT 'duplicate_event_id', count(*), min(match_id, 10) FROM {audit_duplicate_event_ids}
    UNION ALL
    SELECT 'null_events', count(*) FILTER (match_id IS NULL OR event_id IS NULL OR type IS NULL), NULL FROM match_events
    UNION ALL
    SELECT 'null_players', count(*) FILTER (match_id IS NULL OR player_id IS NULL), NULL FROM match_rosters
    UNION ALL
    SELECT 'null_matches', count(*) FILTER (match_id IS NULL), NULL FROM match_headers
    UNION ALL
    SELECT 'owned_not_stored', count(*), min(match_id, 10) FROM owned ANTI JOIN match_headers USING (match_id)
    UNION ALL
    SELECT 'stored_not_owned', count(*), min(match_id, 10) FROM match_headers ANTI JOIN owned USING (match_id)
)
SELECT check_name, violations, coalesce(array_to_string(ids, ','), '') AS sample_ids, violations = 0 AS passed
FROM checks
