WITH counts AS (SELECT event_date AS seen, event_name, count(*) AS n FROM mart GROUP BY ALL),
calendar AS (
    SELECT unnest(generate_series(min(seen), DATE '2024-01-30', INTERVAL 1 DAY))::DATE AS event_date
    FROM counts
)
SELECT event_date, event_name, count(*) AS baseline_days, avg(n) AS avg_count,
       max(seen) AS last_seen_date, event_date NOT IN (SELECT seen FROM counts) AS whole_day_missing
FROM calendar
JOIN counts AS past ON seen BETWEEN event_date - 7 AND event_date - 1
WHERE event_name IS NOT NULL
  AND NOT EXISTS (FROM counts WHERE seen = event_date AND event_name = past.event_name)
GROUP BY event_date, event_name
