WITH judged AS (
    SELECT export_type, shard_date,
           count(*) OVER (PARTITION BY export_type, shard_date) AS shard_rows,
           [p FOR p IN event_params IF p.key IN ('page_location', 'page_title', 'page_referrer')]
               AS texts,
           [p FOR p IN event_params IF p.key IN ('ga_session_id', 'engagement_time_msec')]
               AS integers,
           own_date
    FROM deliveries
)
SELECT export_type, shard_date, reason, count(*) AS bad_rows, shard_rows
FROM judged, (VALUES ('bad_date'), ('stray_date'), ('repeated_param'), ('wrong_slot')) AS r(reason)
WHERE CASE reason
    WHEN 'bad_date' THEN own_date IS NULL
    WHEN 'stray_date' THEN own_date <> shard_date
    WHEN 'repeated_param'
        THEN list_unique([p.key FOR p IN texts || integers]) < len(texts || integers)
    ELSE len([p FOR p IN texts IF p.value.string_value IS NULL AND p.value.int_value IS NOT NULL])
        + len([p FOR p IN integers
               IF p.value.int_value IS NULL AND p.value.string_value IS NOT NULL])
        > 0
END
GROUP BY ALL
