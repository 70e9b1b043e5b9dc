SELECT user_pseudo_id, ga_session_id, event_date, event_timestamp, event_name,
       page_location, page_referrer, session_source, session_medium, session_campaign
FROM placed WHERE place = 1
