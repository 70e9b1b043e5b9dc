SELECT event_date, (exported_on > DATE '2024-01-23')::INTEGER AS batch_no, count(*) AS row_count
FROM flat_rows WHERE export_type = 'daily'
GROUP BY ALL
