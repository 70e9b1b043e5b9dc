SELECT * EXCLUDE (export_type, shard_date, exported_at, exported_on, param_count)
FROM flat_rows WHERE export_type = 'daily'
