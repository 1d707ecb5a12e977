WITH storage AS (
    SELECT batch || '/' || folder || '/' || file_name AS path, *
    FROM match_files
    QUALIFY version_id = max(version_id) OVER (PARTITION BY path)
)
SELECT path, batch_rank, octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM storage JOIN source_batches USING (batch)
WHERE content IS NOT NULL AND suffix(file_name, '.json')
