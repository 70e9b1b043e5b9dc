SELECT * EXCLUDE (
    export_type, shard_date, exported_at, exported_on, param_count, preference, event_no
)
FROM (
    SELECT *, 'stored' AS origin FROM versions WHERE exported_on < DATE '2024-01-30'
    UNION ALL
    SELECT *, 'live' FROM versions WHERE export_type = 'intraday' AND shard_date = DATE '2024-01-30'
)
QUALIFY preference = min(preference) OVER (PARTITION BY origin, event_no)
    AND (origin = 'live' OR event_date < DATE '2024-01-30')
