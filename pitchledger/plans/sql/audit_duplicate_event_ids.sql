WITH ids AS (
    SELECT match_id, event_id, count(*) AS copies, count(DISTINCT e) AS versions FROM match_events e GROUP BY ALL
)
SELECT match_id, sum(copies)::BIGINT AS n_rows, count(event_id) AS distinct_ids,
       coalesce(sum(copies) FILTER (event_id IS NULL), 0)::BIGINT AS null_ids,
       count(event_id) FILTER (copies > 1) AS repeated_ids,
       count(event_id) FILTER (versions > 1) AS conflicting_ids
FROM ids
GROUP BY match_id
HAVING n_rows != distinct_ids
