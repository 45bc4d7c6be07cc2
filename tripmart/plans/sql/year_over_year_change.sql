SELECT
    borough,
    month,
    trips,
    prior_trips,
    (now * 0.01)::DECIMAL(20, 2) AS revenue,
    (past * 0.01)::DECIMAL(20, 2) AS prior_revenue,
    (
        (20000 * (now - past) + sign(now - past) * abs(past)) // nullif(2 * past, 0) * 0.01
    )::DECIMAL(20, 2) AS pct_change
FROM (
    SELECT
        pu_borough AS borough,
        month(pickup_dt)::INT AS month,
        count(*) FILTER (year(pickup_dt) = 2025) AS trips,
        count(*) FILTER (year(pickup_dt) = 2024) AS prior_trips,
        (sum(total_amount) FILTER (year(pickup_dt) = 2025) * 100)::HUGEINT AS now,
        (sum(total_amount) FILTER (year(pickup_dt) = 2024) * 100)::HUGEINT AS past
    FROM staged_editions
    WHERE edition IN ('received', 'legacy') AND year(pickup_dt) IN (2024, 2025)
    GROUP BY ALL
)
