SELECT
    trip_id, trip_distance, trip_duration_minutes, average_speed_mph, total_amount, tip_amount,
    vendor_name, payment_type_desc
FROM staged
WHERE pickup_date = '2025-07-10'
    AND (pu_borough, pu_zone, pu_service_zone) = ('Quellhaven', 'Halvermere Airport', 'Airports')
ORDER BY total_amount DESC, trip_id
LIMIT 50
