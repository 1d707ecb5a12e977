WITH split AS (
    SELECT doc_id, item_id, is_item,
        unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
    FROM (
        SELECT doc_id, text, false AS is_item FROM documents
        UNION ALL BY NAME
        SELECT item_id, text, true AS is_item FROM benchmark
    )
),
postings AS (SELECT doc_id, term, count(*) AS tf FROM split WHERE NOT is_item GROUP BY ALL),
corpus AS (SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_terms FROM postings),
normalisers AS (
    SELECT doc_id, 50 + 50 * sum(tf) * n_docs // n_terms AS m FROM postings, corpus GROUP BY doc_id, n_docs, n_terms
),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus
    GROUP BY term, n_docs
),
scored AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, term FROM split WHERE is_item)
    JOIN postings USING (term) JOIN weights USING (term) JOIN normalisers USING (doc_id)
    GROUP BY item_id, doc_id
    HAVING score > 0
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scored
QUALIFY rank <= 50
