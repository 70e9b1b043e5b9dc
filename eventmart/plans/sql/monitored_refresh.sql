WITH runs(run_date, previous_date) AS (
    VALUES (DATE '2024-01-28', DATE '2024-01-26'), (DATE '2024-01-30', DATE '2024-01-28')
),
writes AS (
    SELECT versions.*, run_date AS written_on, replaced_from, model_from, model_until
    FROM versions JOIN mart_runs ON exported_on <= run_date
    WHERE first_date IS NULL
       OR shard_date BETWEEN first_date AND run_date AND event_date BETWEEN first_date AND run_date
    QUALIFY preference = min(preference) OVER (PARTITION BY run_date, event_no)
),
-- The mart, and the events behind the session table, right after each run.
events AS (
    SELECT *, run_date - event_date AS age FROM writes, runs
    WHERE written_on = run_date OR written_on < run_date AND event_date < replaced_from
),
session_events AS (
    SELECT * FROM writes, runs
    WHERE event_date >= greatest(model_from, run_date - 3)
      AND (written_on = run_date OR written_on < run_date AND event_date <= model_until)
),
queries AS (
    SELECT * REPLACE (creation_time AT TIME ZONE 'UTC' AS creation_time)
    FROM warehouse_jobs WHERE job_type = 'QUERY'
),
findings(check_name, run_date) AS (
    SELECT 'job_cost', run_date FROM queries, runs
    WHERE query LIKE '%stg_web__events%'
      AND creation_time::DATE = run_date AND hour(creation_time) >= 11
    QUALIFY row_number() OVER (PARTITION BY run_date) <= 10
    UNION ALL
    SELECT 'row_count', run_date
    FROM (
        SELECT run_date, count(*) FILTER (age = 0) AS today, count(*) FILTER (age > 0) AS past,
               count(DISTINCT age) FILTER (age > 0) AS days
        FROM events WHERE age BETWEEN 0 AND 8 GROUP BY run_date
    )
    WHERE today > 0 AND (2 * today * days < past OR today * days > 2 * past)
    UNION ALL
    SELECT 'null_rates', run_date FROM events WHERE age <= 3 GROUP BY run_date, event_date
    HAVING 100 * count(user_pseudo_id) < 99 * count(*) OR count(event_timestamp) < count(*)
        OR 100 * count(ga_session_id) < 95 * count(*)
    UNION ALL
    SELECT 'event_distribution', run_date
    FROM (
        SELECT run_date, count(*) FILTER (age = 0) AS today, count(*) FILTER (age > 0) AS past,
               count(DISTINCT age) FILTER (age > 0) AS days
        FROM events WHERE age BETWEEN 0 AND 7 AND event_name IS NOT NULL
        GROUP BY run_date, event_name
    )
    WHERE today > 0 AND 10 * today * days < 3 * past
    UNION ALL
    SELECT 'duplicates', run_date FROM events WHERE age <= 3
    GROUP BY run_date, event_date, event_no HAVING count(*) > 2
    UNION ALL
    SELECT 'direct_share', run_date
    FROM (
        SELECT *, session_source = '(direct)' AND session_medium = '(none)' AS is_direct
        FROM events WHERE age <= 3
        QUALIFY 1 = row_number() OVER (
            PARTITION BY run_date, user_pseudo_id, ga_session_id
            ORDER BY event_timestamp NULLS FIRST, event_bundle_sequence_id NULLS FIRST,
                event_name NULLS FIRST, event_date
        )
    )
    GROUP BY run_date, event_date HAVING round(1000 * count(*) FILTER (is_direct) / count(*)) > 800
    UNION ALL
    SELECT 'consent', run_date FROM events WHERE age <= 3 GROUP BY run_date, event_date
    HAVING round(1000 * count(*) FILTER (analytics_storage_consent = 'Denied') / count(*)) > 300
    UNION ALL
    SELECT 'registration', run_date
    FROM (
        SELECT run_date, event_date, user_pseudo_id, ga_session_id,
               session_source, session_medium, session_campaign,
               count(user_id) BETWEEN 1 AND count(*) - 1 AS registers
        FROM session_events GROUP BY ALL
    )
    WHERE registers GROUP BY run_date, event_date HAVING count(*) > 10
    UNION ALL
    SELECT 'schema_drift', run_date
    FROM (SELECT shard_date, exported_on, unnest(event_params) AS p FROM deliveries), runs
    WHERE p.key IS NOT NULL AND greatest(shard_date, exported_on) <= run_date
    GROUP BY run_date, p.key, p.value.string_value IS NULL, p.value.int_value IS NULL
    HAVING count(DISTINCT shard_date = run_date) = 1
    UNION ALL
    SELECT 'cost_overrun', run_date
    FROM queries AS job
    JOIN runs ON job.creation_time::DATE BETWEEN previous_date + 1 AND run_date
    JOIN queries AS past
        ON past.destination_table = job.destination_table AND past.total_bytes_billed > 0
       AND job.creation_time::DATE - past.creation_time::DATE BETWEEN 1 AND 7
    GROUP BY run_date, job.job_id, job.total_bytes_billed
    HAVING job.total_bytes_billed::HUGEINT * count(*) > 10 * sum(past.total_bytes_billed)
),
checks(check_name) AS (
    VALUES ('job_cost'), ('row_count'), ('null_rates'), ('event_distribution'), ('duplicates'),
           ('direct_share'), ('consent'), ('registration'), ('schema_drift'), ('cost_overrun')
)
SELECT run_date, check_name, count(findings.run_date) AS violations,
       violations = 0 OR check_name = 'job_cost' AS passed
FROM (SELECT run_date, check_name FROM runs, checks)
LEFT JOIN findings USING (run_date, check_name)
GROUP BY run_date, check_name
