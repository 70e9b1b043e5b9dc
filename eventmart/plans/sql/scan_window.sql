SELECT * FROM mart
WHERE event_date BETWEEN DATE '2024-01-08' AND DATE '2024-01-28' AND event_name = 'purchase'
