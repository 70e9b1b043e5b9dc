-- What the visitor sketches estimate.
WITH seen AS (
    SELECT DISTINCT shard_date, geo.country AS geo_country, user_pseudo_id
    FROM export_daily WHERE user_pseudo_id IS NOT NULL
)
SELECT ends.shard_date, ends.geo_country, window_days, count(DISTINCT user_pseudo_id) AS visitors
FROM (SELECT DISTINCT shard_date, geo_country, unnest([1, 7, 28]) AS window_days FROM seen) AS ends
JOIN seen
    ON seen.geo_country IS NOT DISTINCT FROM ends.geo_country
   AND ends.shard_date - seen.shard_date BETWEEN 0 AND window_days - 1
GROUP BY ALL
