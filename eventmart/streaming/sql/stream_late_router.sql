SELECT shard_date, count(*) AS late_rows,
       count(*) FILTER (event_name = 'purchase') AS late_purchases,
       max(exported_on - shard_date)::INTEGER AS max_lag_days,
       max(exported_at AT TIME ZONE 'UTC') AS last_exported_at,
       count(*) FILTER (exported_on - shard_date > 60) AS beyond_backfill
FROM deliveries WHERE export_type = 'daily' AND exported_on - shard_date > 3
GROUP BY shard_date
