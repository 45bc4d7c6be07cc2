SELECT
    trip_id,
    CASE
        WHEN passenger_count IS NULL THEN 'no_passenger_count'
        WHEN dropoff_dt < pickup_dt THEN 'negative_duration'
        WHEN dropoff_dt = pickup_dt THEN 'zero_duration'
        ELSE 'missing_time'
    END AS reason,
    vendorid,
    file_month,
    date_diff('second', pickup_dt, dropoff_dt) AS seconds
FROM decoded
WHERE trip_id NOT IN (SELECT trip_id FROM staged)
