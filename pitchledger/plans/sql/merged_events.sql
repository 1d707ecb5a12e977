SELECT * FROM main.match_events ANTI JOIN match_exports USING (match_id)
UNION ALL BY NAME
SELECT match_id, unnest(events, recursive := true) FROM {latest_exports}
