SELECT date_trunc('hour', make_timestamp(event_timestamp)) AS hour_start, event_name,
       count(*) AS events, count(*) - count(user_pseudo_id) AS anonymous_events
FROM (
    SELECT DISTINCT user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id
    FROM export_intraday WHERE event_timestamp IS NOT NULL
)
GROUP BY ALL
