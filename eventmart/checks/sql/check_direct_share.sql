WITH openings AS (
    SELECT event_date, session_source = '(direct)' AND session_medium = '(none)' AS is_direct
    FROM placed WHERE event_date >= DATE '2024-01-27'
    QUALIFY place = min(place) OVER (PARTITION BY user_pseudo_id, ga_session_id)
)
SELECT event_date, count(*) FILTER (is_direct) AS direct_sessions, count(*) AS total_sessions,
       round(1000 * direct_sessions / total_sessions) / 10 AS pct_direct
FROM openings
GROUP BY event_date
HAVING pct_direct > 80
