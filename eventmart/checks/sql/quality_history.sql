WITH dates AS (
    SELECT event_date AS day, count(*) AS n,
           100 * count(user_pseudo_id) < 99 * n OR count(event_timestamp) < n
               OR 100 * count(ga_session_id) < 95 * n AS null_rates_alert,
           round(1000 * count(*) FILTER (analytics_storage_consent = 'Denied') / n) > 300
               AS consent_alert
    FROM mart GROUP BY event_date
),
names AS (SELECT event_date AS day, event_name, count(*) AS n FROM mart GROUP BY ALL),
drops AS (
    SELECT today.day
    FROM names AS today
    JOIN names AS past
        ON past.event_name = today.event_name AND today.day - past.day BETWEEN 1 AND 7
    GROUP BY today.day, today.event_name, today.n
    HAVING 10 * today.n * count(*) < 3 * sum(past.n)
),
off_days AS (
    SELECT today.day
    FROM dates AS today JOIN dates AS past ON today.day - past.day BETWEEN 1 AND 8
    GROUP BY today.day, today.n
    HAVING 2 * today.n * count(*) < sum(past.n) OR today.n * count(*) > 2 * sum(past.n)
),
direct_days AS (
    SELECT day
    FROM (
        SELECT day, session_source = '(direct)' AND session_medium = '(none)' AS is_direct
        FROM dates JOIN placed ON day - event_date BETWEEN 0 AND 3
        QUALIFY place = min(place) OVER (PARTITION BY day, user_pseudo_id, ga_session_id)
            AND event_date = day
    )
    GROUP BY day
    HAVING round(1000 * count(*) FILTER (is_direct) / count(*)) > 800
)
SELECT day AS event_date, n AS row_count, day IN (FROM off_days) AS row_count_alert,
       null_rates_alert, day IN (FROM direct_days) AS direct_share_alert, consent_alert,
       (SELECT count(*) FROM session_rows AS s
        WHERE s.event_date = day AND has_registration_mid_session) > 10 AS registration_alert,
       (SELECT count(*) FROM drops WHERE drops.day = dates.day) AS dropped_events
FROM dates
