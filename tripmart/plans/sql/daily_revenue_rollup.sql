SELECT pickup_date AS full_date, count(*) AS trips, sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM month_trips
GROUP BY ROLLUP (pickup_date)
HAVING trips > 0
ORDER BY full_date NULLS FIRST
