SELECT player_id, recipient_id, count(*) AS passes, sum(count(*)) OVER ()::BIGINT AS total_passes
FROM match_events
WHERE type = 'pass' AND outcome = 'complete' AND recipient_id IS NOT NULL
GROUP BY player_id, recipient_id
QUALIFY passes >= 0.0005 * total_passes
