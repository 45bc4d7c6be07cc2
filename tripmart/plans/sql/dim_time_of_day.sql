SELECT
    *,
    (SELECT count(*) FROM staged WHERE pickup_time_key = time_key) AS pickups,
    (SELECT count(*) FROM staged WHERE dropoff_time_key = time_key) AS dropoffs
FROM day_minutes
