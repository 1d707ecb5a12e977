WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM documents, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )) AS split(piece)
),
places AS (SELECT lang, words, generate_subscripts(words, 1) AS place FROM pieces),
frequent AS (
    SELECT lang, array_to_string(words[place : place + size - 1], ' ') AS phrase, size, count(*) AS a
    FROM places, range(1, 6) AS sizes(size)
    WHERE place + size - 1 <= len(words)
    GROUP BY ALL
    HAVING a >= 100
),
standing AS (
    SELECT *, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS k
    FROM frequent f
    WHERE NOT EXISTS (
        FROM frequent longer
        WHERE longer.lang = f.lang AND longer.size > f.size AND longer.a >= f.a
            AND contains(' ' || longer.phrase || ' ', ' ' || f.phrase || ' ')
    )
),
weakest AS (
    SELECT s.lang, s.phrase, s.a, head.a AS l, tail.a AS r, n,
        (1000::HUGEINT * s.a * n // (head.a::HUGEINT * tail.a))::BIGINT AS score
    FROM standing s
    JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) totals ON totals.lang = s.lang
    JOIN frequent head ON head.lang = s.lang AND head.phrase = array_to_string(words[1 : k], ' ')
    JOIN frequent tail ON tail.lang = s.lang AND tail.phrase = array_to_string(words[k + 1 :], ' ')
    QUALIFY row_number() OVER (PARTITION BY s.lang, s.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM weakest
QUALIFY rank <= 2000
