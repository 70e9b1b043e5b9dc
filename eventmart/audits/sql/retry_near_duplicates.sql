SELECT user_pseudo_id, event_timestamp, event_name, count(*) AS copies,
       min(event_bundle_sequence_id) AS min_bundle_id,
       max(event_bundle_sequence_id) AS max_bundle_id,
       min(event_date) AS first_date, count(DISTINCT [page_location]) = 1 AS same_page
FROM mart
WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL AND event_name IS NOT NULL
GROUP BY ALL
HAVING copies > 1
