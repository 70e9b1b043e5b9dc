WITH daily AS (
    SELECT *, least(shard_date, event_date) AS earliest,
           greatest(shard_date, event_date, exported_on) AS latest
    FROM flat_rows WHERE export_type = 'daily'
),
after_first AS (
    SELECT * FROM daily WHERE earliest >= DATE '2024-01-01' AND latest <= DATE '2024-01-15'
),
after_second AS (
    SELECT * FROM after_first
    UNION ALL
    SELECT * FROM daily
    WHERE latest <= DATE '2024-01-28'
      AND earliest > (SELECT coalesce(max(event_date), DATE '2023-12-31') FROM after_first)
),
after_third AS (
    SELECT * FROM after_second
    UNION ALL
    SELECT * FROM daily
    WHERE latest <= DATE '2024-01-30'
      AND earliest > (SELECT coalesce(max(event_date), DATE '2023-12-31') FROM after_second)
)
SELECT event_date, user_pseudo_id, user_id, event_name, event_timestamp, event_bundle_sequence_id,
       traffic_source, traffic_medium, traffic_campaign,
       session_source, session_medium, session_campaign,
       analytics_storage_consent, is_active_user, page_location, ga_session_id
FROM after_third
