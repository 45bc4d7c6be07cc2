SELECT
    trip_id, pickup_dt, dropoff_dt, vendor_name, passenger_count, rate_code_desc,
    payment_type_desc, store_and_forward, trip_distance, fare_amount, extra, mta_tax, tip_amount,
    tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
    cbd_congestion_fee, pu_borough, pu_zone, pu_service_zone, do_borough, do_zone, do_service_zone
FROM staged
