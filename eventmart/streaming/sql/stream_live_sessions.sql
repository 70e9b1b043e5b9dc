SELECT user_pseudo_id, ga_session_id,
       min(event_timestamp) AS session_start_timestamp,
       max(event_timestamp) AS session_end_timestamp,
       count(DISTINCT event_no) AS events,
       count(DISTINCT event_no)
           FILTER (event_name = 'page_view' AND analytics_storage_consent = 'Granted')
           AS page_views,
       count(DISTINCT event_no)
           FILTER (event_name = 'purchase' AND analytics_storage_consent = 'Granted') AS purchases,
       count(user_id) BETWEEN 1 AND count(*) - 1 AS has_registration_mid_session
FROM versions
WHERE export_type = 'intraday' AND user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
GROUP BY ALL
