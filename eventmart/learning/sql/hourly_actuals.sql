-- The rows of the volume forecast, with the flat baseline that it has to beat.
WITH counts AS (
    SELECT event_name, date_trunc('hour', make_timestamp(event_timestamp)) AS hour, count(*) AS n
    FROM mart WHERE event_name IS NOT NULL
    GROUP BY ALL
)
SELECT event_name, hour_start,
       coalesce(sum(n) FILTER (hour = hour_start), 0)::BIGINT AS actual_events,
       coalesce(sum(n) FILTER (hour_start::DATE - hour::DATE BETWEEN 1 AND 7), 0) / 168
           AS flat_baseline
FROM counts, range(DATE '2024-01-23', DATE '2024-01-30', INTERVAL 1 HOUR) AS hours(hour_start)
GROUP BY event_name, hour_start
HAVING min(hour) < DATE '2024-01-23'
