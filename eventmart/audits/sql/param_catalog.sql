WITH numbered AS (
    SELECT event_name, event_params, row_number() OVER () AS id,
           count(*) OVER (PARTITION BY event_name) AS name_rows
    FROM export_daily
),
entries AS (
    SELECT *, count(*) OVER (PARTITION BY id, p.key) AS occurrences
    FROM (SELECT event_name, id, name_rows, unnest(event_params) AS p FROM numbered)
    WHERE p.key IS NOT NULL
)
SELECT event_name, p.key AS param_key, count(DISTINCT id) AS rows_with_key,
       count(DISTINCT id) FILTER (occurrences > 1) AS rows_repeating_key,
       count(DISTINCT id) / max(name_rows) AS coverage,
       count(p.value.string_value) AS string_entries, count(p.value.int_value) AS int_entries,
       count(DISTINCT p.value.string_value) AS distinct_strings,
       max(length(p.value.string_value))::INTEGER AS max_length
FROM entries
GROUP BY ALL
