SELECT * EXCLUDE (exported_on, param_count) REPLACE (exported_at AT TIME ZONE 'UTC' AS exported_at)
FROM flat_rows
