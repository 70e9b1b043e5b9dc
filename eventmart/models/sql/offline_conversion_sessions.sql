SELECT sale.user_pseudo_id, sale.event_timestamp, sale.event_name, sale.event_bundle_sequence_id,
       sale.event_date, sale.purchase_revenue,
       touch.ga_session_id, touch.session_source, touch.session_medium, touch.session_campaign,
       (sale.event_timestamp::HUGEINT - touch.event_timestamp) / 1e6 AS gap_sec
FROM placed AS sale
LEFT JOIN (FROM mart WHERE ga_session_id IS NOT NULL AND session_source IS NOT NULL) AS touch
    ON touch.user_pseudo_id = sale.user_pseudo_id AND touch.event_timestamp <= sale.event_timestamp
WHERE sale.event_name IN ('purchase', 'generate_lead') AND sale.ga_session_id IS NULL
QUALIFY row_number() OVER (
    PARTITION BY sale.user_pseudo_id, sale.place
    ORDER BY touch.event_timestamp DESC, touch.event_bundle_sequence_id DESC NULLS LAST,
        touch.event_name DESC NULLS LAST
) = 1
