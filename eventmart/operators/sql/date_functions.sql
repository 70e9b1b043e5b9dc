SELECT deliveries.event_date AS date_text, count(*) AS row_count, own_date AS event_date,
       date_trunc('month', own_date)::DATE AS month_start,
       date_trunc('year', own_date)::DATE AS year_start,
       strftime(own_date + 1, '%Y%m%d') AS next_shard_suffix,
       (DATE '2024-01-30' - own_date)::INTEGER AS age_days,
       coalesce(DATE '2024-01-30' - own_date BETWEEN 0 AND 3, false) AS in_overwrite_window,
       coalesce(DATE '2024-01-30' - own_date BETWEEN 0 AND 60, false) AS in_backfill_window
FROM deliveries
WHERE export_type = 'daily'
GROUP BY deliveries.event_date, own_date
