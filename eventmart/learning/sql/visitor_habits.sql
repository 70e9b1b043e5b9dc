-- The measures by which visitors are segmented.
SELECT user_pseudo_id, count(DISTINCT event_date) AS active_days,
       count(*) FILTER (event_name = 'page_view') AS page_views,
       count(*) FILTER (event_name = 'purchase') AS purchases,
       sum(greatest(engagement_time_msec, 0)) / 1000 AS engagement_sec
FROM mart WHERE user_pseudo_id IS NOT NULL AND analytics_storage_consent = 'Granted'
GROUP BY ALL
