WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    -- Five hex digits are four digits of base 32.
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(sha1(payload), 1 + 5 * (digit // 4), 5))::BIGINT >> (15 - 5 * (digit % 4))) & 31)
        ]
        FOR digit IN range(32)
    ], '') AS payload_digest,
    CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads
