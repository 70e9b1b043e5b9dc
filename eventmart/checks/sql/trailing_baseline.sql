WITH counts AS (SELECT event_date, event_name, count(*) AS n FROM mart GROUP BY ALL)
SELECT today.event_date, today.event_name, today.n AS event_count, count(past.n) AS baseline_days,
       avg(past.n) AS avg_count,
       round(1000 * (today.n * count(past.n) - sum(past.n)) / sum(past.n)) / 10 AS pct_change
FROM counts AS today
LEFT JOIN counts AS past
    ON past.event_name IS NOT DISTINCT FROM today.event_name
   AND today.event_date - past.event_date BETWEEN 1 AND 7
GROUP BY today.event_date, today.event_name, today.n
