SELECT DISTINCT ON (match_id) * FROM match_exports ORDER BY match_id, export_id DESC
