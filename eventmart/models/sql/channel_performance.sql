SELECT (3 - bit_count(grouping(session_source, session_medium, session_campaign)))::INTEGER
           AS depth,
       session_source, session_medium, session_campaign,
       count(DISTINCT (user_pseudo_id, ga_session_id))
           FILTER (user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL) AS sessions,
       count(DISTINCT user_pseudo_id) AS visitors, sum(page_views)::BIGINT AS page_views,
       sum(purchases)::BIGINT AS purchases, sum(purchases_total)::BIGINT AS purchases_total,
       sum(purchases) / nullif(sessions, 0) AS purchases_per_session
FROM session_rows
GROUP BY ROLLUP (session_source, session_medium, session_campaign)
HAVING count(*) > 0
