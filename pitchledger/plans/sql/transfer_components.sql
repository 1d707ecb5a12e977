WITH RECURSIVE listed AS (
    SELECT DISTINCT season, team_id, player_id
    FROM match_rosters JOIN match_headers USING (match_id)
    WHERE player_id IS NOT NULL
), links AS (
    SELECT DISTINCT season, a.team_id, b.team_id AS other FROM listed a JOIN listed b USING (season, player_id)
), reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.season, reach.team_id, links.other
    FROM reach JOIN links ON links.season = reach.season AND links.team_id = reach.other
)
SELECT *
FROM (SELECT season, team_id, min(other) AS network_id, count(*) AS network_teams FROM reach GROUP BY ALL)
JOIN (SELECT season, team_id, count(*) - 1 AS linked_teams FROM links GROUP BY ALL) USING (season, team_id)
