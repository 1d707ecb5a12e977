SELECT * FROM main.match_headers ANTI JOIN match_exports USING (match_id)
UNION ALL BY NAME
SELECT * FROM {exported_headers}
