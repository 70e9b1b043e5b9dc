WITH matched AS (
    SELECT *
    FROM (SELECT shard_date, exported_at, event_name, row_number() OVER () AS id FROM export_daily)
    LEFT JOIN (FROM refresh_runs WHERE status = 'SUCCEEDED')
        ON started_at >= exported_at
       AND (started_at AT TIME ZONE 'UTC')::DATE - shard_date BETWEEN 0 AND lookback_days
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY started_at, run_id) = 1
)
SELECT shard_date, run_id, run_kind, count(*) AS row_count,
       count(*) FILTER (event_name = 'purchase') AS purchases,
       max(epoch_us(started_at) - epoch_us(exported_at)) / 3600e6 AS max_wait_hours
FROM matched
GROUP BY ALL
