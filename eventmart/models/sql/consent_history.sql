WITH states AS (
    SELECT user_pseudo_id, event_timestamp AS valid_from, min(analytics_storage_consent) AS consent
    FROM mart
    WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
      AND analytics_storage_consent IS NOT NULL
    GROUP BY ALL
),
changes AS (
    FROM states
    QUALIFY consent IS DISTINCT FROM
        lag(consent) OVER (PARTITION BY user_pseudo_id ORDER BY valid_from)
)
SELECT user_pseudo_id, valid_from,
       lead(valid_from) OVER (PARTITION BY user_pseudo_id ORDER BY valid_from) AS valid_to,
       consent, valid_to IS NULL AS is_current
FROM changes
