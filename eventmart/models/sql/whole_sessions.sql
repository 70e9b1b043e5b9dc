SELECT user_pseudo_id, ga_session_id, min(event_date) AS start_date, max(event_date) AS end_date,
       count(*) AS events,
       count(DISTINCT (event_date, placed.session_source, placed.session_medium, session_campaign))
           AS fact_rows,
       (max(event_timestamp)::HUGEINT - min(event_timestamp)) / 1e6 AS duration_sec,
       first(placed.session_source ORDER BY place) FILTER (placed.session_source IS NOT NULL)
           AS session_source,
       first(placed.session_medium ORDER BY place) FILTER (placed.session_source IS NOT NULL)
           AS session_medium,
       arg_min(page_location, place) FILTER (event_name = 'page_view') AS landing_page,
       arg_max(page_location, place) FILTER (event_name = 'page_view') AS exit_page,
       count(*) FILTER (event_name = 'purchase') AS purchases
FROM placed
WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
GROUP BY user_pseudo_id, ga_session_id
