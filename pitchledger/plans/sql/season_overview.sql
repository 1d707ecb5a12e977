SELECT competition, season, n_matches, n_players, n_events, coalesce(player_goals, 0) AS player_goals, top_goals
FROM (
    SELECT competition, season, count(*) AS n_matches,
           sum(n_players)::BIGINT AS n_players, sum(n_events)::BIGINT AS n_events
    FROM {stored_matches}
    GROUP BY ALL
)
LEFT JOIN (
    SELECT competition, season, sum(goals)::BIGINT AS player_goals, max(goals) AS top_goals
    FROM {player_season_stats}
    GROUP BY ALL
) USING (competition, season)
