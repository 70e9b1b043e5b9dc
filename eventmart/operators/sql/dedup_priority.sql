SELECT user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id,
       count(*) FILTER (export_type = 'daily') OVER event AS daily_copies,
       count(*) FILTER (export_type = 'intraday') OVER event AS intraday_copies,
       export_type, exported_at AT TIME ZONE 'UTC' AS exported_at,
       event_date, session_source, engagement_time_msec, purchase_revenue
FROM versions
WINDOW event AS (PARTITION BY event_no)
QUALIFY preference = min(preference) OVER event AND count(*) OVER event > 1
