WITH match_headers AS {merged_headers}, match_rosters AS {merged_rosters}, match_events AS {merged_events}
SELECT * FROM {player_match_stats}
