SELECT event_date, count(*) FILTER (state = 'Granted') AS granted,
       count(*) FILTER (state = 'Denied') AS denied, count(*) - count(state) AS unknown,
       round(1000 * denied / count(*)) / 10 AS pct_denied
FROM (SELECT event_date, analytics_storage_consent AS state FROM mart)
WHERE event_date >= DATE '2024-01-27'
GROUP BY event_date
HAVING pct_denied > 30
