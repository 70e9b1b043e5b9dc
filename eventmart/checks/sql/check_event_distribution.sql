SELECT DATE '2024-01-30' AS event_date, event_name, today AS event_count, past / days AS avg_count,
       round(1000 * (today * days - past) / past) / 10 AS pct_change
FROM (
    SELECT event_name, count(*) FILTER (age = 0) AS today, count(*) FILTER (age > 0) AS past,
           count(DISTINCT age) FILTER (age > 0) AS days
    FROM (SELECT event_name, DATE '2024-01-30' - event_date AS age FROM mart)
    WHERE age BETWEEN 0 AND 7 AND event_name IS NOT NULL
    GROUP BY event_name
)
WHERE today > 0 AND 10 * today * days < 3 * past
