-- The values that the engagement quantiles are drawn from.
SELECT session_source, session_medium, list_sort(list(engagement_time_sec)) AS seconds
FROM session_rows WHERE engagement_time_sec > 0
GROUP BY ALL
