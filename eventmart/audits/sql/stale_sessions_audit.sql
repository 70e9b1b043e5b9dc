WITH stored AS (SELECT * EXCLUDE (origin) FROM sessions_by_origin WHERE origin = 'maintained'),
due AS (SELECT * EXCLUDE (origin) FROM sessions_by_origin WHERE origin = 'from the maintained mart')
SELECT event_date, count(*) FILTER (outdated) AS outdated_rows,
       count(*) FILTER (NOT outdated) AS missing_rows,
       sum(if(outdated, -page_views_total, page_views_total))::BIGINT AS page_views_behind,
       sum(if(outdated, -purchases_total, purchases_total))::BIGINT AS purchases_behind
FROM (
    SELECT *, true AS outdated FROM (FROM stored EXCEPT FROM due)
    UNION ALL
    SELECT *, false FROM (FROM due EXCEPT FROM stored)
)
GROUP BY event_date
