SELECT
    trip.trip_id,
    first(later.trip_id ORDER BY later.pickup_dt, later.trip_id) AS next_trip_id,
    min(date_diff('second', trip.dropoff_dt, later.pickup_dt)) AS wait_seconds
FROM staged AS trip
LEFT JOIN staged AS later
    ON later.vendorid = trip.vendorid
    AND later.pulocationid = trip.dolocationid
    AND later.pickup_dt >= trip.dropoff_dt
    AND later.pickup_dt <= trip.dropoff_dt + INTERVAL 3600 SECOND
GROUP BY trip.trip_id
