WITH headed AS (SELECT * FROM match_events JOIN match_headers USING (match_id)),
offences (match_id, problem) AS (
    SELECT match_id, 'event_without_header' FROM match_events ANTI JOIN match_headers USING (match_id)
    UNION ALL
    SELECT match_id, 'roster_without_header' FROM match_rosters ANTI JOIN match_headers USING (match_id)
    UNION ALL
    SELECT match_id, 'header_without_roster' FROM match_headers ANTI JOIN match_rosters USING (match_id)
    UNION ALL
    SELECT match_id, 'same_team_twice' FROM match_headers WHERE home_team_id = away_team_id
    UNION ALL
    SELECT match_id, 'event_team_unknown' FROM headed WHERE team_id NOT IN (home_team_id, away_team_id)
    UNION ALL
    SELECT match_id, 'actor_off_roster' FROM headed ANTI JOIN match_rosters USING (match_id, player_id)
    UNION ALL
    SELECT match_id, 'recipient_off_roster'
    FROM headed e ANTI JOIN match_rosters r ON r.match_id = e.match_id AND r.player_id = e.recipient_id
    WHERE recipient_id IS NOT NULL
)
SELECT match_id, problem, count(*) AS n_rows FROM offences WHERE match_id IS NOT NULL GROUP BY ALL
