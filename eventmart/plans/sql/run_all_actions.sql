WITH loads(table_name, first_date) AS (
    VALUES ('overwrite', DATE '2024-01-27'), ('mart', DATE '2024-01-27'),
           ('backfill', DATE '2023-12-01'), ('checkpoint', DATE '2024-01-01')
),
events AS (
    SELECT *
    FROM versions
    JOIN loads ON least(shard_date, event_date) >= first_date
    WHERE greatest(shard_date, event_date, exported_on) <= DATE '2024-01-30'
    QUALIFY if(table_name = 'checkpoint', export_type = 'daily',
               preference = min(preference) OVER (PARTITION BY table_name, event_no))
)
SELECT table_name, event_date, count(*) AS row_count, count(DISTINCT user_pseudo_id) AS visitors
FROM (
    SELECT table_name, event_date, user_pseudo_id FROM events
    UNION ALL
    SELECT 'sessions', event_date, user_pseudo_id
    FROM events WHERE table_name = 'mart' AND event_date >= DATE '2024-01-29'
    GROUP BY event_date, user_pseudo_id, ga_session_id,
             session_source, session_medium, session_campaign
)
GROUP BY ALL
