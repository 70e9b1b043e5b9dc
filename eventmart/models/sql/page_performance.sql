WITH hits AS (
    SELECT *, regexp_extract(page_location, '^[^?#]*') AS page, event_name = 'page_view' AS is_view,
           if(is_view AND user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL, place, NULL)
               AS view_no
    FROM placed WHERE page_location IS NOT NULL AND analytics_storage_consent = 'Granted'
),
marked AS (
    SELECT *, view_no = min(view_no) OVER visit AS enters,
           view_no = max(view_no) OVER visit AS leaves
    FROM hits
    WINDOW visit AS (PARTITION BY user_pseudo_id, ga_session_id)
)
SELECT page, count(*) FILTER (is_view) AS views,
       count(DISTINCT user_pseudo_id) FILTER (is_view) AS visitors,
       count(*) FILTER (enters) AS entrances, count(*) FILTER (leaves) AS exits,
       coalesce(sum(engagement_time_msec), 0) / 1000 AS engagement_sec
FROM marked
GROUP BY page
HAVING views > 0
