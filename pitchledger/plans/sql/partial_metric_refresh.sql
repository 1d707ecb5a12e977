WITH exported_before AS (SELECT * FROM {player_match_stats} SEMI JOIN match_exports USING (match_id))
SELECT * FROM (
    WITH match_headers AS {merged_headers}, match_rosters AS {merged_rosters}, match_events AS {merged_events},
    exported AS (
        SELECT player_id, competition, season FROM exported_before
        UNION
        SELECT player_id, competition, season FROM {player_match_stats} SEMI JOIN match_exports USING (match_id)
    )
    SELECT s.*, exported.player_id IS NOT NULL AS touched
    FROM {player_season_stats} s LEFT JOIN exported USING (player_id, competition, season)
)
