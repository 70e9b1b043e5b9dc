WITH differing AS (
    SELECT 'extra' AS side, * FROM (FROM maintained_mart EXCEPT FROM mart)
    UNION ALL
    SELECT 'missing', * FROM (FROM mart EXCEPT FROM maintained_mart)
),
cells AS (
    SELECT event_date, user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, field,
           if(count(*) = 2, 'stale', min(side)) AS status, count(DISTINCT content) = 2 AS differs
    FROM (
        SELECT side, event_date, user_pseudo_id, event_timestamp, event_name,
               event_bundle_sequence_id, cell.key AS field, [cell.value::VARCHAR] AS content
        FROM differing, json_each(to_json(differing)) AS cell
    )
    WHERE field <> 'side'
    GROUP BY ALL
)
SELECT * EXCLUDE (field, differs),
       string_agg(field, ',' ORDER BY field) FILTER (differs) AS changed_columns
FROM cells
GROUP BY ALL
