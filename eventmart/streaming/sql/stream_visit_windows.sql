WITH hits AS (
    SELECT DISTINCT user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id
    FROM export_intraday WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
),
starts AS (
    SELECT user_pseudo_id, event_timestamp AS visit_start
    FROM hits
    QUALIFY (event_timestamp::HUGEINT - lag(event_timestamp) OVER (
        PARTITION BY user_pseudo_id ORDER BY event_timestamp
    ) <= 1800000000) IS NOT TRUE
)
SELECT hits.user_pseudo_id, visit_start, max(event_timestamp) AS visit_end, count(*) AS events
FROM hits
ASOF JOIN starts ON hits.user_pseudo_id = starts.user_pseudo_id AND event_timestamp >= visit_start
GROUP BY ALL
