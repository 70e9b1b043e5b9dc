SELECT export_type, user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id,
       [p.value.string_value FOR p IN event_params IF p.key = 'page_location'][1] AS page_location,
       [p.value.string_value FOR p IN event_params IF p.key = 'page_title'][1] AS page_title,
       [p.value.string_value FOR p IN event_params IF p.key = 'page_referrer'][1] AS page_referrer,
       [p.value.int_value FOR p IN event_params IF p.key = 'ga_session_id'][1] AS ga_session_id,
       [p.value.int_value FOR p IN event_params IF p.key = 'engagement_time_msec'][1]
           AS engagement_time_msec,
       coalesce(len(event_params), 0)::INTEGER AS param_count
FROM deliveries
