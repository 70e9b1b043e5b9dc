SELECT event_date, event_name, count(*) AS event_count FROM mart GROUP BY ALL
