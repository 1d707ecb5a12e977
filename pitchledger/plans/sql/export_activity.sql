WITH memberships AS (
    SELECT *, floor(epoch(exported_at) / 86400) - unnest(range(7)) AS start_day
    FROM (SELECT DISTINCT ON (export_id) * FROM match_exports)
)
SELECT to_timestamp(86400 * start_day) AS period_start, competition, count(*) AS exports,
       count(*) FILTER (corrected) AS corrections,
       count(*) FILTER (received_at > exported_at + INTERVAL 24 HOURS) AS late_exports,
       sum(len(events))::BIGINT AS n_events
FROM memberships
GROUP BY ALL
