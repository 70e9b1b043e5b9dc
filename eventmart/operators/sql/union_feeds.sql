SELECT * EXCLUDE (shard_date, exported_at, exported_on, param_count)
FROM flat_rows
WHERE exported_on <= DATE '2024-01-30'
  AND shard_date BETWEEN DATE '2024-01-27' AND DATE '2024-01-30'
  AND event_date BETWEEN DATE '2024-01-27' AND DATE '2024-01-30'
