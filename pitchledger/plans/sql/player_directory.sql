WITH entries AS (
    SELECT * FROM match_rosters JOIN match_headers USING (match_id) WHERE player_id IS NOT NULL
),
latest AS (
    SELECT DISTINCT ON (player_id) player_id, name AS current_name, team_id AS current_team_id
    FROM entries
    ORDER BY player_id, match_date DESC, match_id DESC
),
names AS (
    -- Unlike a plain decomposition, strip_accents leaves Hangul syllables whole, and lower knows no final sigma.
    SELECT player_id, name, trim(regexp_replace(lower(strip_accents(name)), '[^\pL\pN]+', ' ', 'g')) AS search_key,
           count(*) AS matches, min(match_date) AS first_date, max(match_date) AS last_date
    FROM entries
    GROUP BY player_id, name
)
SELECT names.*, current_name, current_team_id,
       count(DISTINCT player_id) OVER (PARTITION BY search_key) - 1 AS namesakes
FROM names JOIN latest USING (player_id)
