SELECT * EXCLUDE (shard_date, exported_at, exported_on, param_count, preference, event_no),
       CASE WHEN exported_on <= DATE '2024-01-24' THEN 0
            WHEN exported_on <= DATE '2024-01-27' THEN 1 ELSE 2 END AS batch_no
FROM versions
QUALIFY preference = min(preference) OVER (PARTITION BY event_no)
