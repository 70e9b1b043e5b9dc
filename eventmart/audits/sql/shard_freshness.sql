WITH calendar AS (
    SELECT unnest(generate_series(min(shard_date), DATE '2024-01-30', INTERVAL 1 DAY))::DATE
        AS shard_date
    FROM deliveries
)
SELECT shard_date, count(landed) AS daily_rows, count(export_type) - count(landed) AS intraday_rows,
       count(DISTINCT landed) AS deliveries,
       min(landed) AS first_exported_at, max(landed) AS last_exported_at,
       CASE WHEN daily_rows = 0 THEN if(intraday_rows > 0, 'provisional', 'missing')
            WHEN first_exported_at > shard_date + INTERVAL 48 HOUR THEN 'late'
            ELSE 'on_time' END AS status
FROM calendar
LEFT JOIN (
    SELECT *, if(export_type = 'daily', exported_at AT TIME ZONE 'UTC', NULL) AS landed
    FROM deliveries
) USING (shard_date)
GROUP BY shard_date
