SELECT match_id, export_id, m.competition, score_home, score_away, m.corrected, n_players, n_events
FROM {upsert_matches} m LEFT JOIN {latest_exports} USING (match_id)
