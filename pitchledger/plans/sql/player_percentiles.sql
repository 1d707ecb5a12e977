SELECT player_id, competition, season, count(*) OVER league AS peers,
       100 * percent_rank() OVER (league ORDER BY goals_per90) AS goals_percentile,
       100 * percent_rank() OVER (league ORDER BY xg_per90) AS xg_percentile,
       100 * percent_rank() OVER (league ORDER BY tackles_won_per90) AS tackles_percentile
FROM {player_season_stats}
WHERE minutes >= 30
WINDOW league AS (PARTITION BY competition, season)
