SELECT
    pickup_date_key,
    pickup_date AS full_date,
    location_key AS pickup_location_key,
    borough,
    zone_name,
    service_zone,
    count(*) AS trips,
    sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM month_trips
JOIN locations ON (borough, zone_name, service_zone) = (pu_borough, pu_zone, pu_service_zone)
GROUP BY ALL
ORDER BY revenue DESC, full_date, borough, zone_name, service_zone
LIMIT 10
