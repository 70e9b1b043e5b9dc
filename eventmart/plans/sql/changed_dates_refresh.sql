WITH earlier AS (
    SELECT * EXCLUDE (
        export_type, shard_date, exported_at, exported_on, param_count, preference, event_no
    )
    FROM versions WHERE exported_on < DATE '2024-01-29'
    QUALIFY preference = min(preference) OVER (PARTITION BY event_no)
)
SELECT event_date, count(*) FILTER (kind = 'added') AS rows_added,
       count(*) FILTER (kind = 'removed') AS rows_removed,
       count(*) FILTER (kind = 'stored') AS row_count
FROM (
    SELECT event_date, 'added' AS kind FROM (FROM mart EXCEPT FROM earlier)
    UNION ALL
    SELECT event_date, 'removed' FROM (FROM earlier EXCEPT FROM mart)
    UNION ALL
    SELECT event_date, 'stored' FROM mart
)
GROUP BY ALL
HAVING rows_added + rows_removed > 0
