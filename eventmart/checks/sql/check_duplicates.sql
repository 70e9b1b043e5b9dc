SELECT event_date, user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id,
       count(*) AS duplicate_count
FROM flat_rows WHERE event_date >= DATE '2024-01-27'
GROUP BY ALL
HAVING duplicate_count > 2
