SELECT event_date, null_rates_ok, consent_ok,
       if(null_rates_ok AND consent_ok, total, 0) AS published_rows,
       if(null_rates_ok AND consent_ok, 0, total) AS held_rows
FROM (
    SELECT event_date, count(*) AS total,
           100 * (total - count(user_pseudo_id)) <= total AND count(event_timestamp) = total
               AND 20 * (total - count(ga_session_id)) <= total AS null_rates_ok,
           10000 * count(*) FILTER (analytics_storage_consent = 'Denied') < 3005 * total
               AS consent_ok
    FROM mart GROUP BY event_date
)
