WITH judged_rosters AS (
    SELECT *,
           CASE WHEN match_id IS NULL OR player_id IS NULL THEN 'null_required'
                WHEN match_id NOT IN (SELECT match_id FROM main.match_headers) THEN 'no_header'
           END AS reason
    FROM main.match_rosters
),
judged_events AS (
    SELECT *,
           CASE WHEN match_id IS NULL OR event_id IS NULL OR type IS NULL THEN 'null_required'
                WHEN match_id NOT IN (SELECT match_id FROM main.match_headers) THEN 'no_header'
                WHEN row_number() OVER same_id > rank() OVER same_id THEN 'exact_copy'
                WHEN rank() OVER same_id > 1 THEN 'id_conflict'
           END AS reason
    FROM main.match_events
    WINDOW same_id AS (
        PARTITION BY match_id, event_id, type IS NULL
        ORDER BY minute, second, team_id, player_id, x, y, type, outcome NULLS FIRST, recipient_id NULLS FIRST,
                 xg NULLS FIRST
    )
),
facts AS (
    WITH match_rosters AS (SELECT * FROM judged_rosters WHERE reason IS NULL),
         match_events AS (SELECT * FROM judged_events WHERE reason IS NULL)
    SELECT match_id, goals, passes FROM {player_match_stats}
    UNION ALL BY NAME SELECT match_id FROM main.match_headers
    UNION ALL BY NAME SELECT match_id, coalesce(reason, 'player') AS kind FROM judged_rosters
    UNION ALL BY NAME SELECT match_id, coalesce(reason, 'event') AS kind FROM judged_events
)
SELECT match_id, count(*) FILTER (kind = 'player') AS n_players, count(*) FILTER (kind = 'event') AS n_events,
       count(*) FILTER (kind = 'null_required') AS null_required, count(*) FILTER (kind = 'no_header') AS no_header,
       count(*) FILTER (kind = 'exact_copy') AS exact_copy, count(*) FILTER (kind = 'id_conflict') AS id_conflict,
       coalesce(sum(goals), 0)::BIGINT AS player_goals, coalesce(sum(passes), 0)::BIGINT AS player_passes
FROM facts
GROUP BY match_id
