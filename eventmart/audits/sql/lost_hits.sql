SELECT event_date, device_category, count(*) AS linked_events,
       count(*) FILTER (is_broken) AS broken_events,
       count(DISTINCT (user_pseudo_id, event_previous_timestamp)) FILTER (is_broken) AS lost_hits,
       broken_events / linked_events AS broken_share
FROM (
    SELECT *, NOT EXISTS (
        FROM mart AS hit
        WHERE hit.user_pseudo_id = link.user_pseudo_id
          AND hit.event_timestamp = link.event_previous_timestamp
    ) AS is_broken
    FROM mart AS link WHERE user_pseudo_id IS NOT NULL AND event_previous_timestamp IS NOT NULL
)
GROUP BY event_date, device_category
