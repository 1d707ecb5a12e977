WITH signed AS (
    SELECT *, 'header' AS part, -1 AS sign FROM match_headers
    UNION ALL BY NAME SELECT *, 'roster' AS part, -1 AS sign FROM match_rosters
    UNION ALL BY NAME SELECT *, 'events' AS part, -1 AS sign FROM match_events
    UNION ALL BY NAME SELECT *, 'header' AS part, 1 AS sign FROM {merged_headers}
    UNION ALL BY NAME SELECT *, 'roster' AS part, 1 AS sign FROM {merged_rosters}
    UNION ALL BY NAME SELECT *, 'events' AS part, 1 AS sign FROM {merged_events}
),
balances AS (SELECT * EXCLUDE (sign), sum(sign) AS balance FROM signed GROUP BY ALL)
SELECT match_id, match_id NOT IN (SELECT match_id FROM match_headers) AS is_new,
       bool_or(part = 'header' AND balance != 0) AS header_changes,
       bool_or(part = 'roster' AND balance != 0) AS roster_changes,
       bool_or(part = 'events' AND balance != 0) AS events_change
FROM balances SEMI JOIN match_exports USING (match_id)
GROUP BY match_id
