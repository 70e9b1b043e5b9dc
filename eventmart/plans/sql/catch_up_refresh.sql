WITH last_success AS (
    SELECT max(started_at) AS started_at,
           coalesce((max(started_at) AT TIME ZONE 'UTC')::DATE - 3, DATE '-infinity') AS first_date
    FROM refresh_runs
    WHERE status = 'SUCCEEDED' AND started_at < TIMESTAMPTZ '2024-01-31 00:00:00+00'
),
loads AS (
    SELECT event_date, event_name, first_date, false AS reloaded
    FROM versions, last_success
    WHERE exported_at <= started_at
    QUALIFY preference = min(preference) OVER (PARTITION BY event_no)
    UNION ALL
    SELECT event_date, event_name, first_date, true
    FROM versions, last_success
    WHERE least(shard_date, event_date) >= first_date
      AND greatest(shard_date, event_date, exported_on) <= DATE '2024-01-30'
    QUALIFY preference = min(preference) OVER (PARTITION BY event_no)
)
SELECT event_date, event_name, count(*) FILTER (NOT reloaded) AS events_before,
       count(*) FILTER (reloaded OR event_date < first_date) AS events_after,
       event_date >= first_date AS in_window
FROM loads
GROUP BY ALL
