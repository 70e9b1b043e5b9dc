-- Each session's viewed pages in order, with a null for every purchase among them.
SELECT list(if(event_name = 'page_view', regexp_extract(page_location, '^[^?#]*'), NULL)
            ORDER BY event_timestamp, event_name, event_bundle_sequence_id NULLS FIRST) AS path
FROM mart
WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL AND event_timestamp IS NOT NULL
  AND (event_name = 'purchase' OR event_name = 'page_view' AND page_location IS NOT NULL)
GROUP BY user_pseudo_id, ga_session_id
