SELECT DATE '2024-01-30' AS event_date, today AS row_count, past / days AS avg_rows,
       round(1000 * (today * days - past) / past) / 10 AS pct_change
FROM (
    SELECT count(*) FILTER (age = 0) AS today, count(*) FILTER (age > 0) AS past,
           count(DISTINCT age) FILTER (age > 0) AS days
    FROM (SELECT DATE '2024-01-30' - event_date AS age FROM mart)
    WHERE age BETWEEN 0 AND 8
)
WHERE today > 0 AND (2 * today * days < past OR today * days > 2 * past)
