-- The values that the lateness quantiles are drawn from.
SELECT export_type, event_name,
       list_sort(list((epoch_us(exported_at)::HUGEINT - event_timestamp) / 1e6)) AS seconds
FROM deliveries WHERE event_timestamp IS NOT NULL
GROUP BY ALL
