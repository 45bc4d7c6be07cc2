-- Every trip overlaps itself, hence the ones taken off.
SELECT
    trip.trip_id,
    trip.pulocationid,
    count(*) FILTER (peer.pickup_dt <= trip.pickup_dt) - 1 AS open_at_pickup,
    count(*) - 1 AS overlapping_trips
FROM staged AS trip
JOIN staged AS peer
    ON peer.pulocationid = trip.pulocationid
    AND peer.pickup_dt < trip.dropoff_dt
    AND peer.dropoff_dt > trip.pickup_dt
GROUP BY ALL
