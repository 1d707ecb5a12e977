WITH links AS (
    SELECT season, team_id, player_id, recipient_id, count(*) AS passes, count(DISTINCT match_id) AS matches,
           avg(x) AS mean_x, avg(y) AS mean_y
    FROM match_events JOIN match_headers USING (match_id)
    WHERE type = 'pass' AND outcome = 'complete' AND recipient_id != player_id
    GROUP BY ALL
)
SELECT l.*, l.passes / sum(l.passes) OVER (PARTITION BY l.season, l.team_id, l.player_id) AS share,
       coalesce(back.passes, 0) AS return_passes
FROM links l
LEFT JOIN links back ON back.season = l.season AND back.team_id = l.team_id
                    AND back.player_id = l.recipient_id AND back.recipient_id = l.player_id
