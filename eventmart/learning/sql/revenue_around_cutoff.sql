-- The visitors that the value forecast covers, and what they really spent.
SELECT user_pseudo_id,
       coalesce(sum(amount) FILTER (event_date < DATE '2024-01-16'), 0) AS past_revenue,
       coalesce(sum(amount) FILTER (event_date - DATE '2024-01-16' BETWEEN 0 AND 13), 0)
           AS actual_revenue
FROM (SELECT DISTINCT user_pseudo_id FROM mart WHERE event_date < DATE '2024-01-16')
LEFT JOIN purchases USING (user_pseudo_id)
WHERE user_pseudo_id IS NOT NULL
GROUP BY ALL
