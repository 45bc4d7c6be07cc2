-- Integer division cuts toward zero, so adding half the divisor rounds half away from zero.
SELECT
    hour, trips, ((2 * units + sign(units) * n) // (2 * n) * 0.000001)::DECIMAL(14, 6) AS avg_total
FROM (
    SELECT
        hour(pickup_dt)::INT AS hour,
        count(*) AS trips,
        (sum(total_amount) * 1_000_000)::HUGEINT AS units,
        count(total_amount) AS n
    FROM month_trips
    WHERE pu_borough ILIKE 'corvane'
    GROUP BY ALL
)
ORDER BY trips DESC, hour
