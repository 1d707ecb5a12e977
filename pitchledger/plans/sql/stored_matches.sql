SELECT h.*,
       (SELECT count(*) FROM match_rosters r WHERE r.match_id = h.match_id) AS n_players,
       (SELECT coalesce(sum(minutes), 0)::BIGINT FROM match_rosters r WHERE r.match_id = h.match_id) AS minutes,
       (SELECT count(*) FROM match_events e WHERE e.match_id = h.match_id) AS n_events,
       (SELECT coalesce(sum(xg), 0) FROM match_events e WHERE e.match_id = h.match_id AND type = 'shot') AS xg
FROM match_headers h
