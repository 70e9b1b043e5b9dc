WITH hours AS (
    SELECT date_trunc('hour', exported_at AT TIME ZONE 'UTC') AS hour_start, count(*) AS row_count,
           count(*) - count(user_pseudo_id) AS null_visitor,
           count(*) - count(event_timestamp) AS null_timestamp,
           count(*) - count(ga_session_id) AS null_session,
           count(*) FILTER (analytics_storage_consent = 'Denied') AS consent_denied
    FROM flat_rows WHERE export_type = 'intraday'
    GROUP BY ALL
)
SELECT hour_start, alert, bad_rows, row_count, bad_rows / row_count AS bad_share
FROM hours
UNPIVOT (bad_rows FOR alert IN (null_visitor, null_timestamp, null_session, consent_denied))
WHERE CASE alert
    WHEN 'null_visitor' THEN 100 * bad_rows > row_count
    WHEN 'null_timestamp' THEN bad_rows > 0
    WHEN 'null_session' THEN 20 * bad_rows > row_count
    ELSE round(1000 * bad_rows / row_count) > 300
END
