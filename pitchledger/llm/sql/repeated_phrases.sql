WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
),
windows AS (
    SELECT doc_id, place,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS phrase
    FROM words
    QUALIFY place + 49 <= n_words
),
copied AS (
    SELECT doc_id, place, true AS is_copy FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)
),
kept AS (
    SELECT doc_id, place, word
    FROM words LEFT JOIN copied USING (doc_id, place)
    QUALIFY count(is_copy) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) = 0
),
rests AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest FROM kept GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM split LEFT JOIN rests USING (doc_id)
