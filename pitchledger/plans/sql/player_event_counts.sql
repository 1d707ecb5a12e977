SELECT match_id, player_id,
       count(*) FILTER (type = 'shot' AND outcome = 'goal') AS goals,
       count(*) FILTER (type = 'shot') AS shots,
       count(*) FILTER (type = 'shot' AND outcome IN ('goal', 'saved')) AS shots_on_target,
       coalesce(sum(xg::VARCHAR::DECIMAL(30, 24)) FILTER (type = 'shot'), 0)::DOUBLE AS xg,
       count(*) FILTER (type = 'pass') AS passes,
       count(*) FILTER (type = 'pass' AND outcome = 'complete') AS passes_completed,
       count(*) FILTER (type = 'tackle') AS tackles,
       count(*) FILTER (type = 'tackle' AND outcome = 'won') AS tackles_won,
       count(*) FILTER (type = 'dribble') AS dribbles,
       count(*) FILTER (type = 'dribble' AND outcome = 'complete') AS dribbles_completed,
       count(*) FILTER (type = 'foul' AND outcome = 'committed') AS fouls_committed,
       count(*) FILTER (type = 'foul' AND outcome = 'won') AS fouls_won
FROM match_events
WHERE match_id IS NOT NULL
GROUP BY match_id, player_id
