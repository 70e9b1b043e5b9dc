SELECT event_date, count(*) AS registration_sessions,
       count(*) FILTER (session_source = '(direct)' AND session_medium = '(none)')
           AS direct_after_registration
FROM session_rows
WHERE has_registration_mid_session AND event_date >= DATE '2024-01-27'
GROUP BY event_date
HAVING count(*) > 10
