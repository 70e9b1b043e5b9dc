SELECT event_date,
       avg((user_pseudo_id IS NULL)::INTEGER) AS pct_null_user_pseudo_id,
       avg((event_timestamp IS NULL)::INTEGER) AS pct_null_timestamp,
       avg((ga_session_id IS NULL)::INTEGER) AS pct_null_session_id,
       avg((session_source IS NULL)::INTEGER) AS pct_null_session_source
FROM mart WHERE event_date >= DATE '2024-01-27'
GROUP BY event_date
HAVING 100 * count(user_pseudo_id) < 99 * count(*) OR count(event_timestamp) < count(*)
    OR 100 * count(ga_session_id) < 95 * count(*)
