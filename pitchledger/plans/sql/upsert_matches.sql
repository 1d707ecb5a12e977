WITH match_headers AS {merged_headers}, match_rosters AS {merged_rosters}, match_events AS {merged_events}
SELECT match_id,
       CASE WHEN match_id NOT IN (SELECT match_id FROM match_exports) THEN 'kept'
            WHEN match_id IN (SELECT match_id FROM main.match_headers) THEN 'replaced'
            ELSE 'inserted' END AS change,
       competition, season, score_home, score_away, corrected, n_players, n_events, minutes, xg
FROM {stored_matches}
