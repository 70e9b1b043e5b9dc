SELECT *, sum(row_count) OVER (ORDER BY lag_days) / sum(row_count) OVER () AS share_within,
       sum(purchases) OVER (ORDER BY lag_days) / nullif(sum(purchases) OVER (), 0)
           AS purchase_share_within,
       CASE WHEN lag_days <= 3 THEN 'overwrite' WHEN lag_days <= 60 THEN 'backfill' ELSE 'none' END
           AS caught_by
FROM (
    SELECT (exported_on - shard_date)::INTEGER AS lag_days, count(*) AS row_count,
           count(*) FILTER (event_name = 'purchase') AS purchases
    FROM deliveries WHERE export_type = 'daily'
    GROUP BY ALL
)
