SELECT user_pseudo_id, ga_session_id, count(DISTINCT session_source) AS source_count,
       arg_min(session_source, place) AS first_source,
       arg_max(session_source, place) AS last_source,
       count(*) FILTER (session_source <> previous) AS changes
FROM (
    SELECT *, lag(session_source) OVER (PARTITION BY user_pseudo_id, ga_session_id ORDER BY place)
        AS previous
    FROM placed
    WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL AND session_source IS NOT NULL
)
GROUP BY ALL
HAVING source_count > 1
