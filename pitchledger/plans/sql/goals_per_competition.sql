WITH shooting AS (
    SELECT competition, type = 'shot' AS is_shot, outcome,
           CASE WHEN type = 'shot' THEN (xg::DECIMAL(18, 12) * 1000000000000::HUGEINT)::HUGEINT END AS picogoals
    FROM match_events JOIN match_headers USING (match_id)
)
SELECT competition,
       count(*) FILTER (is_shot AND outcome = 'goal') AS goals,
       count(*) FILTER (is_shot) AS shots,
       (sum(picogoals) // count(picogoals) + 500000000) // 1000000000 / 1000 AS avg_xg_per_shot
FROM shooting
GROUP BY competition
ORDER BY goals DESC, competition
