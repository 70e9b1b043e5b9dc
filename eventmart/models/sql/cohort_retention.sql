WITH visitors AS (
    SELECT user_pseudo_id, min(event_date) AS cohort_date,
           count(*) OVER (PARTITION BY min(event_date)) AS cohort_size
    FROM mart WHERE user_pseudo_id IS NOT NULL
    GROUP BY user_pseudo_id
)
SELECT cohort_date, (event_date - cohort_date)::INTEGER AS days_since,
       count(DISTINCT user_pseudo_id) AS active_visitors, cohort_size,
       active_visitors / cohort_size AS retention
FROM mart JOIN visitors USING (user_pseudo_id)
GROUP BY cohort_date, event_date, cohort_size
