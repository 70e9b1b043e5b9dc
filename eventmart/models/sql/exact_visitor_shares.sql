-- What the search for heavy visitors estimates.
SELECT shard_date, user_pseudo_id, count(*) AS visitor_rows,
       sum(count(*)) OVER (PARTITION BY shard_date)::BIGINT AS shard_rows
FROM export_daily WHERE user_pseudo_id IS NOT NULL
GROUP BY shard_date, user_pseudo_id
