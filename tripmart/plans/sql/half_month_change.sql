SELECT
    borough,
    (early * 0.01)::DECIMAL(20, 2) AS rev_h1,
    (late * 0.01)::DECIMAL(20, 2) AS rev_h2,
    ((late - early) * 0.01)::DECIMAL(20, 2) AS diff_rev,
    (
        (20000 * (late - early) + sign(late - early) * abs(early)) // nullif(2 * early, 0) * 0.01
    )::DECIMAL(20, 2) AS pct_change_h2_vs_h1
FROM (
    SELECT
        pu_borough AS borough,
        (sum(total_amount) FILTER (day(pickup_dt) < 16) * 100)::HUGEINT AS early,
        (sum(total_amount) FILTER (day(pickup_dt) > 15) * 100)::HUGEINT AS late
    FROM month_trips
    GROUP BY ALL
)
ORDER BY pct_change_h2_vs_h1 DESC NULLS LAST, borough
