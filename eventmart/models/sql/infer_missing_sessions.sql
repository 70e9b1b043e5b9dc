SELECT lost.user_pseudo_id, lost.event_timestamp, lost.event_name, lost.event_bundle_sequence_id,
       lost.event_date, donor.ga_session_id AS inferred_session_id,
       donor.event_timestamp - lost.event_timestamp AS offset_micros
FROM placed AS lost
LEFT JOIN (FROM mart WHERE ga_session_id IS NOT NULL) AS donor
    ON donor.user_pseudo_id = lost.user_pseudo_id
   AND abs(donor.event_timestamp::HUGEINT - lost.event_timestamp) <= 1800000000
WHERE lost.ga_session_id IS NULL
  AND lost.user_pseudo_id IS NOT NULL AND lost.event_timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY lost.user_pseudo_id, lost.place
    ORDER BY abs(offset_micros), offset_micros, donor.ga_session_id
) = 1
