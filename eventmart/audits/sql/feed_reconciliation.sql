SELECT shard_date, count(*) FILTER (daily AND intraday) AS in_both,
       count(*) FILTER (NOT intraday) AS daily_only, count(*) FILTER (NOT daily) AS intraday_only,
       count(*) FILTER (intraday AND attributed_in = ['daily']) AS attribution_gained
FROM (
    SELECT shard_date, bool_or(export_type = 'daily') AS daily,
           bool_or(export_type = 'intraday') AS intraday,
           list(DISTINCT export_type) FILTER (session_traffic_source_last_click.source IS NOT NULL)
               AS attributed_in
    FROM deliveries
    GROUP BY shard_date, user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id
)
GROUP BY shard_date
