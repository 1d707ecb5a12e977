WITH entries AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY match_date, match_id) AS entry_no,
              row_number() OVER (PARTITION BY player_id, team_id ORDER BY match_date, match_id) AS team_entry_no
    FROM match_rosters JOIN match_headers USING (match_id)
    WHERE player_id IS NOT NULL
), spells AS (
    SELECT player_id, team_id, min(entry_no) AS first_entry, last(name ORDER BY entry_no) AS name,
           min(match_date) AS first_date, max(match_date) AS last_date,
           count(*) AS matches, sum(minutes)::BIGINT AS minutes
    FROM entries
    GROUP BY player_id, team_id, entry_no - team_entry_no
)
SELECT player_id, row_number() OVER career::INT AS spell_no, team_id, name, first_date, last_date, matches, minutes,
       lead(team_id) OVER career AS next_team_id
FROM spells
WINDOW career AS (PARTITION BY player_id ORDER BY first_entry)
