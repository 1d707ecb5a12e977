WITH chained AS (
    SELECT *, count(*) FILTER (
                  previous.team_id IS DISTINCT FROM team_id OR previous.type = 'shot' OR previous.outcome = 'incomplete'
              ) OVER (PARTITION BY match_id ORDER BY play_no)::INT AS chain_no
    FROM {on_ball_events}
)
SELECT match_id, chain_no, any_value(team_id) AS team_id, count(*) AS n_events,
       count(*) FILTER (type = 'pass') AS passes, count(DISTINCT player_id) AS players,
       first(60 * minute + second ORDER BY play_no) AS start_second,
       last(60 * minute + second ORDER BY play_no) AS end_second,
       first(x ORDER BY play_no) AS start_x, last(x ORDER BY play_no) AS end_x,
       last(CASE WHEN type = 'shot' AND outcome = 'goal' THEN 'goal'
                 WHEN type = 'shot' THEN 'shot'
                 WHEN outcome = 'incomplete' THEN 'lost'
                 ELSE 'other' END ORDER BY play_no) AS ending
FROM chained
GROUP BY match_id, chain_no
