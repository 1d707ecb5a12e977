SELECT (SELECT count(*) FROM load_runs) AS runs,
       (SELECT max(run_at) FROM load_runs) AS last_run_at,
       count(*) FILTER (is_owner) AS matches,
       count(*) FILTER (NOT is_owner) AS shadowed,
       coalesce(sum(n_events) FILTER (is_owner), 0)::BIGINT AS total_events,
       (SELECT count(*) FROM match_headers WHERE corrected) AS corrected_matches
FROM load_manifest
