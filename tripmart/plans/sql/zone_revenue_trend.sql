WITH days AS (
    SELECT pulocationid, pickup_date AS full_date, count(*) AS trips, sum(total_amount) AS revenue
    FROM staged
    WHERE pulocationid IS NOT NULL AND pickup_date BETWEEN '2025-06-01' AND '2025-08-31'
    GROUP BY ALL
),
series AS (
    SELECT
        pulocationid,
        full_date,
        coalesce(days.trips, 0) AS trips,
        IF(days.trips IS NULL, 0, days.revenue)::DECIMAL(20, 2) AS revenue
    FROM (
        SELECT DISTINCT pulocationid, DATE '2025-06-01' + unnest(range(92))::INT AS full_date
        FROM days
    )
    LEFT JOIN days USING (pulocationid, full_date)
)
SELECT
    *,
    IF(
        full_date < '2025-06-07', NULL, sum(revenue) OVER (in_order ROWS 6 PRECEDING)
    )::DECIMAL(20, 2)
        AS revenue_7d,
    (revenue - lag(revenue, 7) OVER in_order)::DECIMAL(20, 2) AS week_change,
    rank() OVER (PARTITION BY full_date ORDER BY revenue DESC)::INT AS day_rank
FROM series
WINDOW in_order AS (PARTITION BY pulocationid ORDER BY full_date)
