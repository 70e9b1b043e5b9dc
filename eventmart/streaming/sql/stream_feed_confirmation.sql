SELECT user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id,
       min(exported_at AT TIME ZONE 'UTC') FILTER (export_type = 'intraday') AS intraday_at,
       min(exported_at AT TIME ZONE 'UTC') FILTER (export_type = 'daily') AS daily_at,
       CASE WHEN daily_at IS NULL THEN 'unconfirmed'
            WHEN daily_at > intraday_at + INTERVAL 72 HOUR THEN 'late'
            ELSE 'confirmed' END AS status
FROM deliveries
GROUP BY 1, 2, 3, 4
HAVING intraday_at IS NOT NULL
