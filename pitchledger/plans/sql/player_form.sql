SELECT *, CASE WHEN form_minutes >= 30 THEN 90 * form_xg / form_minutes END AS form_xg_per90
FROM (
    SELECT player_id, match_id, match_date, row_number() OVER recent::INT AS appearance_no,
           sum(minutes) OVER recent::BIGINT AS form_minutes,
           sum(goals) OVER recent::BIGINT AS form_goals,
           sum(xg) OVER recent AS form_xg
    FROM {player_match_stats}
    WHERE minutes > 0
    WINDOW recent AS (PARTITION BY player_id ORDER BY match_date, match_id ROWS 4 PRECEDING)
)
