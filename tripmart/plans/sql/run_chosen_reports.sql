SELECT
    cell_place, cells.pickup_date_key, pickup_location_key, borough, zone_name, service_zone,
    row_number() OVER (PARTITION BY cell_place ORDER BY total_amount DESC, trip_id)::INT AS place,
    trip_id, trip_distance, trip_duration_minutes, average_speed_mph, total_amount, tip_amount,
    vendor_name, payment_type_desc, vendor_key, payment_type_key
FROM (
    SELECT
        *,
        row_number() OVER (ORDER BY revenue DESC, full_date, borough, zone_name, service_zone)::INT
            AS cell_place
    FROM top_day_zones
) AS cells
JOIN fact_trip USING (pickup_date_key, pickup_location_key)
QUALIFY place <= 50
