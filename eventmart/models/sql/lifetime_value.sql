SELECT user_pseudo_id, event_date, count(*) AS purchases, sum(amount) AS revenue,
       sum(count(*)) OVER so_far::BIGINT AS lifetime_purchases,
       sum(sum(amount)) OVER so_far AS lifetime_revenue
FROM purchases WHERE user_pseudo_id IS NOT NULL
GROUP BY user_pseudo_id, event_date
WINDOW so_far AS (PARTITION BY user_pseudo_id ORDER BY event_date)
