SELECT * EXCLUDE (
    export_type, shard_date, exported_at, exported_on, param_count, preference, event_no
)
FROM (
    SELECT * FROM versions
    WHERE least(shard_date, event_date) >= DATE '2024-01-27'
      AND greatest(shard_date, event_date, exported_on) <= DATE '2024-01-30'
    QUALIFY preference = min(preference) OVER (PARTITION BY event_no)
    UNION ALL BY NAME
    SELECT * EXCLUDE (
        event_previous_timestamp, ads_storage_consent, page_title, page_referrer,
        engagement_time_msec, transaction_id, purchase_revenue, device_category, geo_country
    )
    FROM versions WHERE exported_on <= DATE '2024-01-26'
    QUALIFY preference = min(preference) OVER (PARTITION BY event_no)
        AND event_date < DATE '2024-01-27'
)
