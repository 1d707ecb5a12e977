WITH counted AS (
    SELECT r.match_id, r.player_id, r.name, r.team_id, r.position, r.minutes, competition, season, match_date,
           count(*) FILTER (type = 'shot' AND outcome = 'goal') AS goals,
           count(*) FILTER (type = 'shot') AS shots,
           count(*) FILTER (type = 'shot' AND outcome IN ('goal', 'saved')) AS shots_on_target,
           coalesce(sum(xg::VARCHAR::DECIMAL(30, 24)) FILTER (type = 'shot'), 0) AS chances,
           count(*) FILTER (type = 'pass') AS passes,
           count(*) FILTER (type = 'pass' AND outcome = 'complete') AS passes_completed,
           count(*) FILTER (type = 'tackle') AS tackles,
           count(*) FILTER (type = 'tackle' AND outcome = 'won') AS tackles_won,
           count(*) FILTER (type = 'dribble') AS dribbles,
           count(*) FILTER (type = 'dribble' AND outcome = 'complete') AS dribbles_completed,
           count(*) FILTER (type = 'foul' AND outcome = 'committed') AS fouls_committed,
           count(*) FILTER (type = 'foul' AND outcome = 'won') AS fouls_won
    FROM match_rosters r
    JOIN match_headers h ON h.match_id = r.match_id
    LEFT JOIN match_events e ON e.match_id = r.match_id AND e.player_id = r.player_id
    WHERE r.player_id IS NOT NULL
    GROUP BY ALL
)
SELECT match_id, player_id, name, team_id, position, minutes, competition, season, match_date,
       goals, shots, shots_on_target,
       round(chances, 4)::DOUBLE AS xg,
       round(goals - chances, 4)::DOUBLE AS goals_minus_xg,
       passes, passes_completed, round(1000 * passes_completed / nullif(passes, 0)) / 10 AS pass_completion_pct,
       tackles, tackles_won, round(1000 * tackles_won / nullif(tackles, 0)) / 10 AS tackle_win_pct,
       dribbles, dribbles_completed, fouls_committed, fouls_won
FROM counted
