SELECT
    day_of_week_name,
    hour,
    trips,
    ((2 * miles + sign(miles) * m) // (2 * m) * 0.0000001)::DECIMAL(14, 7) AS avg_miles,
    ((2 * units + sign(units) * n) // (2 * n) * 0.000001)::DECIMAL(14, 6) AS avg_total
FROM (
    SELECT
        dayname(pickup_dt) AS day_of_week_name,
        hour(pickup_dt)::INT AS hour,
        count(*) AS trips,
        (sum(trip_distance) * 10_000_000)::HUGEINT AS miles,
        count(trip_distance) AS m,
        (sum(total_amount) * 1_000_000)::HUGEINT AS units,
        count(total_amount) AS n
    FROM month_trips
    WHERE is_airport_trip AND isodow(pickup_dt) > 5 AND hour(pickup_dt) >= 20
    GROUP BY ALL
)
ORDER BY day_of_week_name, hour
