WITH pairs AS (
    SELECT p.key AS param_key,
           ['none', 'string', 'int', 'both'][
               1 + (p.value.string_value IS NOT NULL)::INTEGER
                 + 2 * (p.value.int_value IS NOT NULL)::INTEGER
           ] AS slot,
           count(*) FILTER (shard_date < DATE '2024-01-30') AS entries_before,
           count(*) FILTER (shard_date = DATE '2024-01-30') AS entries_today,
           max(shard_date) AS last_seen_date
    FROM (SELECT shard_date, unnest(event_params) AS p FROM deliveries)
    WHERE p.key IS NOT NULL AND shard_date <= DATE '2024-01-30'
    GROUP BY ALL
)
SELECT param_key, slot, if(entries_before = 0, 'appeared', 'vanished') AS change,
       param_key IN (
           SELECT param_key FROM pairs
           GROUP BY ALL HAVING sum(entries_before) > 0 AND sum(entries_today) > 0
       ) AS slot_changed,
       entries_before, entries_today, last_seen_date
FROM pairs WHERE 0 IN (entries_before, entries_today)
