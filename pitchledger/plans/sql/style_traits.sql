SELECT player_id,
       [avg(x), avg(abs(y - 50)), avg((type = 'pass')::INT), avg((type = 'shot')::INT), avg((type = 'tackle')::INT)]
           AS traits
FROM match_events
WHERE type IS NOT NULL
GROUP BY player_id
HAVING count(*) >= 50
