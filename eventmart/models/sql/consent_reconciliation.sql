SELECT date_trunc('week', event_date)::DATE AS week_start, geo_country, device_category,
       count(*) AS events_total, count(*) FILTER (granted) AS events_granted,
       count(*) FILTER (granted AND ads_storage_consent = 'Granted') AS events_ads_granted,
       sum(amount) AS revenue_total, sum(if(granted, amount, 0)) AS revenue_granted,
       (events_total - events_granted) / events_total AS hidden_share
FROM (
    SELECT *, analytics_storage_consent = 'Granted' AS granted,
           if(event_name = 'purchase' AND isfinite(purchase_revenue), purchase_revenue, 0) AS amount
    FROM mart
)
GROUP BY 1, 2, 3
