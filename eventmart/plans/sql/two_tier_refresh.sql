SELECT * EXCLUDE (origin) FROM sessions_by_origin WHERE origin = 'maintained'
