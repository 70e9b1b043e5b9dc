WITH runs(run_date, replaced_from) AS (
    VALUES (DATE '2024-01-01', DATE '2023-12-01'), (DATE '2024-01-30', DATE 'infinity')
)
SELECT event_date, user_pseudo_id, user_id, event_name, event_timestamp, event_bundle_sequence_id,
       traffic_source, traffic_medium, traffic_campaign,
       session_source, session_medium, session_campaign,
       analytics_storage_consent, ads_storage_consent, is_active_user,
       transaction_id, purchase_revenue, device_category, geo_country, param_count
FROM versions
JOIN runs ON exported_on <= run_date
WHERE shard_date BETWEEN run_date - 60 AND run_date
  AND event_date BETWEEN run_date - 60 AND run_date
QUALIFY preference = min(preference) OVER (PARTITION BY run_date, event_no)
    AND event_date < replaced_from
