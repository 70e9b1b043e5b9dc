WITH loaded AS (
    SELECT * FROM versions WHERE exported_on <= DATE '2024-01-28'
    QUALIFY preference = min(preference) OVER (PARTITION BY event_no)
),
reloaded AS (
    SELECT * FROM versions
    WHERE least(shard_date, event_date) >= DATE '2024-01-27'
      AND greatest(shard_date, event_date, exported_on) <= DATE '2024-01-30'
    QUALIFY preference = min(preference) OVER (PARTITION BY event_no)
),
withdrawn AS (
    SELECT user_pseudo_id
    FROM (
        SELECT user_pseudo_id, event_timestamp, min(analytics_storage_consent) AS state
        FROM loaded GROUP BY ALL
    )
    WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL AND state IS NOT NULL
    GROUP BY user_pseudo_id
    HAVING bool_or(state = 'Granted') AND last(state ORDER BY event_timestamp) = 'Denied'
),
written AS (
    SELECT *, withdrawn.user_pseudo_id IS NOT NULL AS erased,
           NOT erased AND later = (event_date >= DATE '2024-01-27') AS in_mart,
           NOT erased AND later = (event_date >= DATE '2024-01-29') AS in_sessions,
           (user_pseudo_id, ga_session_id, session_source, session_medium, session_campaign)
               AS session_row
    FROM (SELECT *, false AS later FROM loaded UNION ALL SELECT *, true FROM reloaded)
    LEFT JOIN withdrawn USING (user_pseudo_id)
)
SELECT event_date, count(*) FILTER (erased) AS events_erased,
       count(DISTINCT session_row) FILTER (erased) AS sessions_erased,
       count(*) FILTER (in_mart) AS events,
       count(DISTINCT session_row) FILTER (in_sessions) AS session_rows,
       count(DISTINCT user_pseudo_id) FILTER (in_mart) AS visitors
FROM written WHERE NOT (later AND erased)
GROUP BY event_date
