WITH RECURSIVE links AS (
    SELECT DISTINCT user_pseudo_id, user_id FROM deliveries WHERE user_pseudo_id IS NOT NULL
),
reachable(user_pseudo_id, other) AS (
    SELECT user_pseudo_id, user_pseudo_id FROM links
    UNION
    SELECT origin, links.user_pseudo_id
    FROM (
        SELECT DISTINCT reachable.user_pseudo_id AS origin, user_id
        FROM reachable JOIN links ON links.user_pseudo_id = other
    )
    JOIN links USING (user_id)
)
SELECT reachable.user_pseudo_id, min(other) AS person_id, count(DISTINCT other) AS person_visitors,
       count(DISTINCT user_id) AS person_accounts
FROM reachable JOIN links ON links.user_pseudo_id = other
GROUP BY ALL
