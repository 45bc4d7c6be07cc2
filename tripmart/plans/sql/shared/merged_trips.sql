-- The trips that exist after all corrections.
SELECT * EXCLUDE (file_month, received_at), 'original' AS origin, NULL::BIGINT AS correction_id
FROM raw_trips
WHERE trip_id NOT IN (SELECT trip_id FROM winning_corrections)
UNION ALL BY NAME
SELECT
    * EXCLUDE (issued_at, change_kind),
    IF(trip_id IN (SELECT trip_id FROM raw_trips), 'updated', 'inserted') AS origin
FROM winning_corrections
WHERE change_kind = 'upsert'
