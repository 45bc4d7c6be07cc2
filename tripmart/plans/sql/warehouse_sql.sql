SELECT
    payment_type_desc, time_bucket, count(*) AS trips, sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM staged
JOIN day_minutes ON time_key = pickup_time_key
WHERE pu_zone = 'Côte d''Évrenne' AND pickup_date_key >= 20250701 AND trip_distance >= 1.5
GROUP BY ALL
