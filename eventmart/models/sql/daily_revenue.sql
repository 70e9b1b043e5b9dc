SELECT event_date, count(*) AS purchase_events, count(*) FILTER (is_order) AS orders,
       sum(if(is_order, amount, 0)) AS revenue, revenue / nullif(orders, 0) AS avg_order_value
FROM (
    SELECT *, coalesce(transaction_id, '') IN ('', '(not set)') OR row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY event_date, event_timestamp NULLS FIRST, event_bundle_sequence_id NULLS FIRST,
            user_pseudo_id NULLS FIRST
    ) = 1 AS is_order
    FROM purchases
)
GROUP BY event_date
