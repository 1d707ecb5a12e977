WITH totals AS (
    SELECT player_id, competition, season,
           first(name ORDER BY match_date DESC, match_id DESC) AS name,
           first(team_id ORDER BY match_date DESC, match_id DESC) AS team_id,
           count(DISTINCT match_id) AS matches_played,
           sum(minutes)::BIGINT AS minutes,
           CASE WHEN sum(minutes) >= 30 THEN sum(minutes) END AS rated_minutes,
           sum(goals)::BIGINT AS goals, sum(xg::DECIMAL(18, 4)) AS chances, sum(shots)::BIGINT AS shots,
           sum(passes)::BIGINT AS passes, sum(passes_completed)::BIGINT AS passes_completed,
           sum(tackles)::BIGINT AS tackles, sum(tackles_won)::BIGINT AS tackles_won
    FROM {player_match_stats}
    GROUP BY player_id, competition, season
)
SELECT player_id, competition, season, name, team_id, matches_played, minutes, goals,
       round(chances, 3)::DOUBLE AS xg,
       round(goals - chances, 3)::DOUBLE AS goals_minus_xg,
       shots, round(1000 * goals / nullif(shots, 0)) / 10 AS shot_conversion_pct,
       passes, passes_completed, round(1000 * passes_completed / nullif(passes, 0)) / 10 AS pass_completion_pct,
       tackles, tackles_won, round(1000 * tackles_won / nullif(tackles, 0)) / 10 AS tackle_win_pct,
       round(90000 * goals / rated_minutes) / 1000 AS goals_per90,
       round((90000 * chances)::BIGINT / rated_minutes) / 1000 AS xg_per90,
       round(90000 * tackles_won / rated_minutes) / 1000 AS tackles_won_per90
FROM totals
