SELECT DATE '2024-01-01' AS checkpoint_before,
       coalesce(max(event_date) + 1, DATE '2024-01-01') AS checkpoint_after,
       count(DISTINCT event_date) AS dates_loaded, count(*) AS rows_loaded
FROM flat_rows
WHERE export_type = 'daily' AND least(shard_date, event_date) >= DATE '2024-01-01'
  AND greatest(shard_date, event_date, exported_on) <= DATE '2024-01-30'
