SELECT
    row_number() OVER (
        ORDER BY store_and_forward, is_airport_trip, is_cbd_trip, is_congestion_surcharge
    )::INT AS trip_characteristics_key,
    *
FROM (
    SELECT DISTINCT store_and_forward, is_airport_trip, is_cbd_trip, is_congestion_surcharge
    FROM staged
)
