SELECT * FROM main.match_rosters ANTI JOIN match_exports USING (match_id)
UNION ALL BY NAME
SELECT match_id, unnest(players, recursive := true) FROM {latest_exports}
