SELECT user_pseudo_id, min(event_date) AS first_date, max(event_date) AS last_date,
       first(session_source ORDER BY event_timestamp, session_source)
           FILTER (event_timestamp IS NOT NULL AND session_source IS NOT NULL) AS first_source,
       first(user_id ORDER BY event_timestamp DESC, user_id)
           FILTER (event_timestamp IS NOT NULL AND user_id IS NOT NULL) AS last_user_id
FROM flat_rows WHERE export_type = 'daily' AND user_pseudo_id IS NOT NULL
GROUP BY user_pseudo_id
