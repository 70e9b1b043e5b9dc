WITH reloaded AS (
    SELECT *, true AS stays_in_mart, true AS stays_in_models
    FROM versions
    WHERE least(shard_date, event_date) >= DATE '2023-12-01'
      AND greatest(shard_date, event_date, exported_on) <= DATE '2024-01-30'
    QUALIFY preference = min(preference) OVER (PARTITION BY event_no)
),
states AS (
    SELECT *, (user_pseudo_id, ga_session_id, session_source, session_medium, session_campaign)
        AS session_row
    FROM (
        SELECT *, false AS later FROM mart_writes
        UNION ALL BY NAME
        SELECT *, true AS later FROM mart_writes WHERE event_date < DATE '2023-12-01'
        UNION ALL BY NAME
        SELECT *, true AS later FROM reloaded
    )
    WHERE stays_in_mart OR stays_in_models
)
SELECT event_date,
       count(*) FILTER (stays_in_mart AND NOT later) AS events_before,
       count(*) FILTER (stays_in_mart AND later) AS events_after,
       count(DISTINCT session_row) FILTER (stays_in_models AND NOT later) AS sessions_before,
       count(DISTINCT session_row) FILTER (stays_in_models AND later) AS sessions_after,
       count(*) FILTER (stays_in_models AND NOT later AND event_name = 'purchase')
           AS purchases_before,
       count(*) FILTER (stays_in_models AND later AND event_name = 'purchase') AS purchases_after
FROM states
GROUP BY ALL
