SELECT * EXCLUDE (
    export_type, shard_date, exported_at, exported_on, param_count, preference, event_no
)
FROM versions WHERE export_type = 'intraday'
QUALIFY preference = min(preference) OVER (PARTITION BY event_date, event_no)
