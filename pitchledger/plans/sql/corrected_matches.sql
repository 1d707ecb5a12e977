SELECT match_id FROM match_headers WHERE corrected ORDER BY match_id
