SELECT player_id, name, competition, season,
       count(DISTINCT match_id) AS matches,
       round(sum(xg::DECIMAL(18, 4)), 2)::DOUBLE AS xg,
       round(sum(goals - xg::DECIMAL(18, 4)), 2)::DOUBLE AS goals_minus_xg,
       round(1000 * sum(passes_completed) / nullif(sum(passes), 0)) / 10 AS pass_completion_pct,
       round(1000 * sum(tackles_won) / nullif(sum(tackles), 0)) / 10 AS tackle_win_pct,
       sum(goals)::BIGINT AS goals, sum(shots)::BIGINT AS shots,
       sum(passes)::BIGINT AS passes, sum(passes_completed)::BIGINT AS completed,
       sum(tackles)::BIGINT AS tackles, sum(tackles_won)::BIGINT AS tackles_won
FROM {player_match_stats}
GROUP BY player_id, name, competition, season
