SELECT shard_date, if(own_date IS NULL, 'invalid_date', 'outside_window') AS reason,
       event_date AS date_text, count(*) AS row_count,
       count(*) FILTER (event_name = 'purchase') AS purchases
FROM deliveries
JOIN mart_runs
    ON exported_on <= run_date AND shard_date < replaced_from
   AND (first_date IS NULL OR shard_date BETWEEN first_date AND run_date)
WHERE export_type = 'daily'
  AND (own_date IS NULL OR first_date IS NOT NULL AND own_date NOT BETWEEN first_date AND run_date)
GROUP BY ALL
