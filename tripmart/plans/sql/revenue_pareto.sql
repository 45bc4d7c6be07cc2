SELECT
    zone_name,
    (own * 0.01)::DECIMAL(20, 2) AS revenue,
    ((20000 * own + sign(own) * abs(whole)) // (2 * whole) * 0.01)::DECIMAL(20, 2) AS share_pct,
    ((20000 * run + sign(run) * abs(whole)) // (2 * whole) * 0.01)::DECIMAL(20, 2) AS cum_share_pct
FROM (
    SELECT *, sum(own) OVER (ORDER BY own DESC, zone_name) AS run, sum(own) OVER () AS whole
    FROM (
        SELECT pu_zone AS zone_name, (sum(total_amount) * 100)::HUGEINT AS own
        FROM month_trips
        GROUP BY ALL
    )
)
WHERE whole <> 0 AND 10 * run * sign(whole) <= 7 * abs(whole)
ORDER BY revenue DESC, zone_name
