SELECT
    trip_id, pickup_dt, dropoff_dt, pickup_date_key, vendor_name, payment_type_desc,
    pu_borough, pu_zone, pu_service_zone, do_borough, do_zone, do_service_zone,
    is_airport_trip, trip_duration_minutes, total_amount
FROM staged
