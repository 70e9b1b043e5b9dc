WITH backfilled AS (
    SELECT *, true AS stays_in_mart, true AS stays_in_models
    FROM versions
    WHERE least(shard_date, event_date) >= DATE '2023-12-03'
      AND greatest(shard_date, event_date, exported_on) <= DATE '2024-02-01'
    QUALIFY preference = min(preference) OVER (PARTITION BY event_no)
),
states AS (
    SELECT *, DATE '2024-01-30' AS run_date FROM mart_writes
    UNION ALL BY NAME
    SELECT *, DATE '2024-02-01' AS run_date FROM mart_writes WHERE event_date < DATE '2023-12-03'
    UNION ALL BY NAME
    SELECT *, DATE '2024-02-01' AS run_date FROM backfilled
),
hits AS (
    SELECT *, list_position(
        ['page_view', 'view_item', 'add_to_cart', 'begin_checkout', 'purchase'], event_name
    ) AS step_no
    FROM states WHERE stays_in_models
),
funnel AS (
    WITH RECURSIVE reached AS (
        SELECT run_date, event_date, user_pseudo_id, ga_session_id, step_no,
               min(event_timestamp) AS reached_at
        FROM hits WHERE step_no = 1 GROUP BY ALL
        UNION ALL
        SELECT run_date, event_date, user_pseudo_id, ga_session_id, hits.step_no,
               min(event_timestamp)
        FROM reached JOIN hits USING (run_date, event_date, user_pseudo_id, ga_session_id)
        WHERE hits.step_no = reached.step_no + 1 AND event_timestamp >= reached_at
        GROUP BY ALL
    )
    SELECT run_date, event_date, count(*) AS purchases FROM reached WHERE step_no = 5 GROUP BY ALL
),
visitor_days AS (
    SELECT *, sum(spent) OVER so_far AS spent_so_far, row_number() OVER so_far = 1 AS is_new
    FROM (
        SELECT run_date, event_date, user_pseudo_id, bool_or(step_no = 5) AS bought,
               sum(if(step_no = 5 AND isfinite(purchase_revenue), purchase_revenue, 0)) AS spent
        FROM hits WHERE user_pseudo_id IS NOT NULL GROUP BY ALL
    )
    WINDOW so_far AS (PARTITION BY run_date, user_pseudo_id ORDER BY event_date)
),
visitors AS (
    SELECT run_date, event_date, sum(spent) AS spent, sum(spent_so_far) FILTER (bought) AS so_far,
           count(*) FILTER (is_new) AS first_time, count(*) FILTER (NOT is_new) AS again
    FROM visitor_days GROUP BY ALL
),
tiers AS (
    SELECT run_date, event_date, count(*) FILTER (stays_in_mart) AS events,
           count(DISTINCT (
               user_pseudo_id, ga_session_id, session_source, session_medium, session_campaign
           )) FILTER (stays_in_models) AS session_rows
    FROM states WHERE stays_in_mart OR stays_in_models GROUP BY ALL
)
SELECT run_date, event_date, events, session_rows, coalesce(purchases, 0) AS funnel_purchases,
       coalesce(spent, 0) AS revenue, coalesce(so_far, 0) AS lifetime_revenue,
       coalesce(first_time, 0) AS new_visitors, coalesce(again, 0) AS returning_visitors
FROM tiers
LEFT JOIN funnel USING (run_date, event_date)
LEFT JOIN visitors USING (run_date, event_date)
