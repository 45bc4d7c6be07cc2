SELECT
    trip_id, pickup_date_key, dropoff_date_key, pickup_time_key, dropoff_time_key,
    dense_rank() OVER (ORDER BY vendor_name)::INT AS vendor_key,
    pickup.location_key AS pickup_location_key,
    dropoff.location_key AS dropoff_location_key,
    dense_rank() OVER (ORDER BY rate_code_desc)::INT AS rate_code_key,
    dense_rank() OVER (ORDER BY payment_type_desc)::INT AS payment_type_key,
    dense_rank() OVER (
        ORDER BY store_and_forward, is_airport_trip, is_cbd_trip, is_congestion_surcharge
    )::INT AS trip_characteristics_key,
    list_position(['P1', 'P2', 'P3_4', 'P5plus', 'UNK'], passenger_group_code)::INT
        AS passenger_group_key,
    trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
    total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee,
    trip_duration_minutes, average_speed_mph, total_surcharges, net_amount_excl_tips,
    vendor_name,
    pickup.location_id AS pickup_location_id,
    dropoff.location_id AS dropoff_location_id,
    rate_code_desc, payment_type_desc,
    store_and_forward, is_airport_trip, is_cbd_trip, is_congestion_surcharge
FROM staged
JOIN locations AS pickup
    ON (pickup.borough, pickup.zone_name, pickup.service_zone)
        = (pu_borough, pu_zone, pu_service_zone)
JOIN locations AS dropoff
    ON (dropoff.borough, dropoff.zone_name, dropoff.service_zone)
        = (do_borough, do_zone, do_service_zone)
