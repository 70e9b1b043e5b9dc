-- The sessions that the propensity model scores, and how they ended.
SELECT user_pseudo_id, ga_session_id, min(event_date) AS start_date,
       count(*) FILTER (event_name = 'purchase') > 0 AS purchased
FROM mart
WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY ALL
HAVING start_date >= DATE '2024-01-21'
