SELECT *, sum(cost_usd) OVER (
    PARTITION BY destination_table, date_trunc('month', job_date) ORDER BY job_date
) AS month_to_date_usd
FROM (
    SELECT (creation_time AT TIME ZONE 'UTC')::DATE AS job_date, destination_table,
           count(*) AS jobs, count(*) FILTER (total_bytes_billed > 500 * 2 ** 30) AS jobs_over_cap,
           coalesce(sum(total_bytes_billed), 0) / 2 ** 30 AS gib_billed,
           coalesce(sum(total_bytes_billed), 0) / 10 ** 12 * 6.25 AS cost_usd
    FROM warehouse_jobs WHERE job_type = 'QUERY'
    GROUP BY ALL
)
