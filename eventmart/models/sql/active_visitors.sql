WITH activity AS (
    SELECT DISTINCT user_pseudo_id, event_date AS day,
           min(event_date) OVER (PARTITION BY user_pseudo_id) AS first_day
    FROM mart WHERE is_active_user
)
SELECT event_date, count(DISTINCT user_pseudo_id) FILTER (first_day = event_date) AS newly_active,
       count(DISTINCT user_pseudo_id) FILTER (day = event_date) AS active_1d,
       count(DISTINCT user_pseudo_id) FILTER (day > event_date - 7) AS active_7d,
       count(DISTINCT user_pseudo_id) AS active_28d
FROM (SELECT DISTINCT event_date FROM mart)
LEFT JOIN activity ON day BETWEEN event_date - 27 AND event_date
GROUP BY event_date
