WITH RECURSIVE links AS (
    SELECT user_pseudo_id, user_id
    FROM mart WHERE user_id IS NOT NULL AND analytics_storage_consent = 'Granted'
    GROUP BY user_pseudo_id, user_id
    QUALIFY count(*) OVER (PARTITION BY user_pseudo_id) <= 5
),
reachable(user_pseudo_id, other) AS (
    SELECT user_pseudo_id, user_pseudo_id FROM mart WHERE user_pseudo_id IS NOT NULL
    UNION
    SELECT origin, links.user_pseudo_id
    FROM (
        SELECT DISTINCT reachable.user_pseudo_id AS origin, user_id
        FROM reachable JOIN links ON links.user_pseudo_id = other
    )
    JOIN links USING (user_id)
)
SELECT person_id, count(DISTINCT user_pseudo_id) AS visitors, min(event_date) AS first_date,
       count(*) FILTER (event_name = 'purchase') AS purchases,
       sum(if(event_name = 'purchase' AND isfinite(purchase_revenue), purchase_revenue, 0))
           AS revenue
FROM mart
JOIN (SELECT user_pseudo_id, min(other) AS person_id FROM reachable GROUP BY ALL)
    USING (user_pseudo_id)
GROUP BY person_id
HAVING purchases > 0
