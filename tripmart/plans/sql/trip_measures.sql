SELECT
    trip_id, pickup_date_key, dropoff_date_key, pickup_time_key, dropoff_time_key,
    passenger_group_code, is_airport_trip, is_cbd_trip, is_congestion_surcharge,
    trip_duration_minutes, average_speed_mph, total_surcharges, net_amount_excl_tips
FROM staged
