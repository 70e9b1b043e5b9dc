WITH RECURSIVE steps(step_no, step_name) AS (
    VALUES (1, 'page_view'), (2, 'view_item'), (3, 'add_to_cart'), (4, 'begin_checkout'),
           (5, 'purchase')
),
hits AS (
    SELECT event_date, user_pseudo_id, ga_session_id, needs_consent, step_no, event_timestamp
    FROM mart
    JOIN steps ON event_name = step_name
    JOIN (VALUES (true), (false)) AS scopes(needs_consent)
        ON analytics_storage_consent = 'Granted' OR NOT needs_consent
    WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL AND event_timestamp IS NOT NULL
),
reached AS (
    SELECT * EXCLUDE (event_timestamp), min(event_timestamp) AS reached_at
    FROM hits WHERE step_no = 1 GROUP BY ALL
    UNION ALL
    SELECT event_date, user_pseudo_id, ga_session_id, needs_consent, hits.step_no,
           min(event_timestamp)
    FROM reached JOIN hits USING (event_date, user_pseudo_id, ga_session_id, needs_consent)
    WHERE hits.step_no = reached.step_no + 1 AND event_timestamp >= reached_at
    GROUP BY ALL
)
SELECT event_date, steps.step_no, step_name,
       count(*) FILTER (reached.step_no = steps.step_no AND needs_consent) AS sessions,
       count(*) FILTER (reached.step_no = steps.step_no AND NOT needs_consent) AS sessions_total
FROM reached, steps
GROUP BY ALL
