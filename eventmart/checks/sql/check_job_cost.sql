SELECT job_id, creation_time AT TIME ZONE 'UTC' AS creation_time, query,
       total_bytes_billed / 2 ** 30 AS gib_billed,
       total_bytes_billed / 10 ** 12 * 6.25 AS estimated_cost_usd
FROM warehouse_jobs AS jobs
WHERE job_type = 'QUERY' AND query LIKE '%stg_web__events%'
  AND jobs.creation_time >= TIMESTAMPTZ '2024-01-30 11:00:00+00'
ORDER BY creation_time DESC, job_id
LIMIT 10
