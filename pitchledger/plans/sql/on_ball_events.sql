SELECT e.*, lead(e) OVER play AS next, lag(e) OVER play AS previous
FROM {ordered_events} e
WHERE type IN ('pass', 'shot', 'dribble')
WINDOW play AS (PARTITION BY match_id ORDER BY play_no)
