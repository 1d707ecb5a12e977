SELECT player_id, competition, season, count(*) AS key_passes,
       count(*) FILTER (next.outcome = 'goal') AS assists,
       coalesce(sum(next.xg), 0) AS xa
FROM {on_ball_events} JOIN match_headers USING (match_id)
WHERE type = 'pass' AND outcome = 'complete' AND recipient_id != player_id
  AND next.type = 'shot' AND next.player_id = recipient_id AND next.team_id = team_id
GROUP BY ALL
