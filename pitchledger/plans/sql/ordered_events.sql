SELECT *, row_number() OVER (
           PARTITION BY match_id
           ORDER BY minute, second, event_id NULLS FIRST, team_id, player_id, x, y,
                    type NULLS FIRST, outcome NULLS FIRST, recipient_id NULLS FIRST, xg NULLS FIRST
       ) AS play_no
FROM match_events
WHERE match_id IS NOT NULL
