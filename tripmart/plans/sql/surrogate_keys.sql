SELECT
    trip_id,
    row_number() OVER load_order AS stg_trip_id,
    IF(pickup_dt < dropoff_dt, count(*) FILTER (pickup_dt < dropoff_dt) OVER load_order, NULL)
        AS fact_trip_key
FROM decoded
WHERE passenger_count IS NOT NULL
WINDOW load_order AS (ORDER BY file_month, received_at, trip_id)
