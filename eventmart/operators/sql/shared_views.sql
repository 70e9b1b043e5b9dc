-- Views that the other statements build on.
WITH deliveries AS (
    SELECT *, (exported_at AT TIME ZONE 'UTC')::DATE AS exported_on,
           CASE WHEN regexp_full_match(event_date, '[0-9]{8}') AND event_date >= '0001'
                THEN try_strptime(event_date, '%Y%m%d')::DATE END AS own_date
    FROM (
        SELECT *, 'daily' AS export_type FROM export_daily
        UNION ALL BY NAME
        SELECT *, 'intraday' AS export_type FROM export_intraday
    )
),
flat_rows AS (
    SELECT CASE export_type WHEN 'daily' THEN own_date ELSE shard_date END AS event_date,
           user_pseudo_id, user_id, event_name, event_timestamp, event_bundle_sequence_id,
           event_previous_timestamp,
           collected_traffic_source.source AS traffic_source,
           collected_traffic_source.medium AS traffic_medium,
           collected_traffic_source.campaign AS traffic_campaign,
           session_traffic_source_last_click.source AS session_source,
           session_traffic_source_last_click.medium AS session_medium,
           session_traffic_source_last_click.campaign AS session_campaign,
           privacy_info.analytics_storage AS analytics_storage_consent,
           privacy_info.ads_storage AS ads_storage_consent,
           is_active_user,
           [p.value.string_value FOR p IN event_params IF p.key = 'page_location'][1]
               AS page_location,
           [p.value.string_value FOR p IN event_params IF p.key = 'page_title'][1] AS page_title,
           [p.value.string_value FOR p IN event_params IF p.key = 'page_referrer'][1]
               AS page_referrer,
           [p.value.int_value FOR p IN event_params IF p.key = 'ga_session_id'][1] AS ga_session_id,
           [p.value.int_value FOR p IN event_params IF p.key = 'engagement_time_msec'][1]
               AS engagement_time_msec,
           ecommerce.transaction_id AS transaction_id,
           ecommerce.purchase_revenue AS purchase_revenue,
           device.category AS device_category,
           geo.country AS geo_country,
           export_type, shard_date, exported_at, exported_on,
           coalesce(len(event_params), 0)::INTEGER AS param_count
    FROM deliveries
    WHERE export_type = 'intraday' OR own_date IS NOT NULL
),
-- Of several versions of an event, the one with the lowest preference wins.
versions AS (
    SELECT *, row_number() OVER (
        ORDER BY export_type, exported_at DESC, event_date, user_id NULLS FIRST,
            event_previous_timestamp NULLS FIRST, traffic_source NULLS FIRST,
            traffic_medium NULLS FIRST, traffic_campaign NULLS FIRST, session_source NULLS FIRST,
            session_medium NULLS FIRST, session_campaign NULLS FIRST,
            analytics_storage_consent NULLS FIRST, ads_storage_consent NULLS FIRST,
            is_active_user NULLS FIRST, page_location NULLS FIRST, page_title NULLS FIRST,
            page_referrer NULLS FIRST, ga_session_id NULLS FIRST, engagement_time_msec NULLS FIRST,
            transaction_id NULLS FIRST, purchase_revenue NULLS FIRST, device_category NULLS FIRST,
            geo_country NULLS FIRST, param_count
    ) AS preference,
    dense_rank() OVER (
        ORDER BY user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id
    ) AS event_no
    FROM flat_rows
),
mart AS (
    SELECT * EXCLUDE (
        export_type, shard_date, exported_at, exported_on, param_count, preference, event_no
    )
    FROM versions
    QUALIFY preference = min(preference) OVER (PARTITION BY event_no)
),
-- The mart with each event's place in its session, counted from the start.
placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_pseudo_id, ga_session_id
        ORDER BY event_timestamp NULLS FIRST, event_bundle_sequence_id NULLS FIRST,
            event_name NULLS FIRST
    ) AS place
    FROM mart
),
-- A history load and two rolling runs: the dates each loads, the first that a later run replaces,
-- and the model dates that stay as this run wrote them.
mart_runs(run_date, first_date, replaced_from, model_from, model_until) AS (
    VALUES (DATE '2024-01-26', NULL, DATE '2024-01-25', DATE '-infinity', DATE '2024-01-26'),
           (DATE '2024-01-28', DATE '2024-01-25', DATE '2024-01-27', DATE '2024-01-27',
            DATE '2024-01-28'),
           (DATE '2024-01-30', DATE '2024-01-27', DATE 'infinity', DATE '2024-01-29',
            DATE 'infinity')
),
mart_writes AS (
    SELECT versions.* EXCLUDE (
               export_type, shard_date, exported_at, exported_on, param_count, preference, event_no
           ),
           event_date < replaced_from AS stays_in_mart,
           event_date BETWEEN model_from AND model_until AS stays_in_models
    FROM versions
    JOIN mart_runs ON exported_on <= run_date
    WHERE first_date IS NULL
       OR shard_date BETWEEN first_date AND run_date AND event_date BETWEEN first_date AND run_date
    QUALIFY preference = min(preference) OVER (PARTITION BY run_date, event_no)
),
maintained_mart AS (
    SELECT * EXCLUDE (stays_in_mart, stays_in_models) FROM mart_writes WHERE stays_in_mart
),
sessions_by_origin AS (
    SELECT origin, event_date, user_pseudo_id, ga_session_id,
           session_source, session_medium, session_campaign,
           count(user_id) BETWEEN 1 AND count(*) - 1 AS has_registration_mid_session,
           count(DISTINCT session_source) > 1 AS has_source_change,
           count(*) FILTER (event_name = 'page_view' AND granted) AS page_views,
           count(*) FILTER (event_name = 'purchase' AND granted) AS purchases,
           sum(CASE WHEN granted THEN engagement_time_msec ELSE 0 END) / 1000
               AS engagement_time_sec,
           count(*) FILTER (event_name = 'page_view') AS page_views_total,
           count(*) FILTER (event_name = 'purchase') AS purchases_total,
           sum(engagement_time_msec) / 1000 AS engagement_time_sec_total,
           min(event_timestamp) AS session_start_timestamp,
           max(event_timestamp) AS session_end_timestamp,
           bool_or(is_active_user) AS is_active_session
    FROM (
        SELECT *, analytics_storage_consent = 'Granted' AS granted
        FROM (
            SELECT 'rebuilt' AS origin, * FROM mart
            UNION ALL BY NAME
            SELECT 'maintained' AS origin, * FROM mart_writes WHERE stays_in_models
            UNION ALL BY NAME
            SELECT 'from the maintained mart' AS origin, * FROM maintained_mart
        )
    )
    GROUP BY ALL
),
session_rows AS (
    SELECT * EXCLUDE (origin) FROM sessions_by_origin WHERE origin = 'rebuilt'
),
purchases AS (
    SELECT *, if(isfinite(purchase_revenue), purchase_revenue, 0) AS amount
    FROM mart WHERE event_name = 'purchase'
)
