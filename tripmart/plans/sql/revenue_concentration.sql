SELECT
    zone_name,
    revenue,
    cum_share_pct,
    (row_number() OVER (ORDER BY revenue DESC, zone_name) - 1)::INT AS place
FROM revenue_pareto
ORDER BY place
