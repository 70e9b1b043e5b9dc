SELECT user_pseudo_id, ga_session_id, user_id, event_timestamp AS identified_at,
       lag(session_source) OVER in_order AS source_before,
       lag(session_medium) OVER in_order AS medium_before,
       session_source AS source_after, session_medium AS medium_after,
       (source_after = '(direct)' AND medium_after = '(none)') IS TRUE
           AND (source_before = '(direct)' AND medium_before = '(none)') IS NOT TRUE
           AND source_before IS NOT NULL AS reset_to_direct
FROM placed
WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL AND event_timestamp IS NOT NULL
WINDOW in_order AS (PARTITION BY user_pseudo_id, ga_session_id ORDER BY place)
QUALIFY user_id IS NOT NULL AND count(user_id) OVER in_order = 1 AND count(*) OVER in_order > 1
