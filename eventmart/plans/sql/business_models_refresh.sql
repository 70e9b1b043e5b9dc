SELECT *, sum(purchases) OVER so_far::BIGINT AS lifetime_purchases,
       sum(revenue) OVER so_far AS lifetime_revenue
FROM (
    SELECT user_pseudo_id, event_date, count(*) AS purchases,
           sum(if(isfinite(purchase_revenue), purchase_revenue, 0)) AS revenue
    FROM mart_writes
    WHERE stays_in_models AND event_name = 'purchase' AND user_pseudo_id IS NOT NULL
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY user_pseudo_id ORDER BY event_date)
