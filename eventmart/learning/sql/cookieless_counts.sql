-- The part of the cookieless model that is counted and not estimated.
SELECT event_date, device_category, count(DISTINCT user_pseudo_id) AS consented_visitors,
       count(DISTINCT (user_pseudo_id, ga_session_id))
           FILTER (user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL) AS consented_sessions,
       count(*) - count(user_pseudo_id) AS cookieless_hits
FROM mart WHERE analytics_storage_consent = if(user_pseudo_id IS NULL, 'Denied', 'Granted')
GROUP BY ALL
