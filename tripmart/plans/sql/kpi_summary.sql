SELECT
    trips,
    (cents * 0.01)::DECIMAL(20, 2) AS revenue,
    ((2 * cents + sign(cents) * trips) // nullif(2 * trips, 0) * 0.01)::DECIMAL(14, 2) AS avg_value
FROM (
    SELECT count(*) AS trips, coalesce(sum(total_amount) * 100, 0)::HUGEINT AS cents
    FROM month_trips
)
