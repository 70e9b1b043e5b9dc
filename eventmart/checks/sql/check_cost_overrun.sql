WITH billed AS (
    SELECT * REPLACE (creation_time AT TIME ZONE 'UTC' AS creation_time)
    FROM warehouse_jobs WHERE job_type = 'QUERY' AND total_bytes_billed > 0
)
SELECT job.job_id, job.creation_time, job.destination_table, job.total_bytes_billed,
       avg(past.total_bytes_billed) AS expected_bytes,
       job.total_bytes_billed / expected_bytes AS overrun_factor
FROM billed AS job
JOIN billed AS past
    ON past.destination_table = job.destination_table
   AND job.creation_time::DATE - past.creation_time::DATE BETWEEN 1 AND 7
GROUP BY 1, 2, 3, 4
HAVING job.total_bytes_billed::HUGEINT * count(*) > 10 * sum(past.total_bytes_billed)
