SELECT DISTINCT * EXCLUDE (trip_id, file_month, received_at) FROM raw_trips
