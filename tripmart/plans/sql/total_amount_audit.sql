SELECT
    vendorid,
    payment_type,
    count(*) AS trips,
    count(*) FILTER (gap > 0) AS overbilled,
    count(*) FILTER (gap < 0) AS underbilled,
    coalesce(sum(gap), 0)::DECIMAL(20, 2) AS net_gap,
    coalesce(max(abs(gap)), 0)::DECIMAL(14, 2) AS largest_gap
FROM (
    SELECT
        *,
        total_amount - fare_amount - extra - mta_tax - tip_amount - tolls_amount
        - improvement_surcharge - congestion_surcharge - airport_fee - cbd_congestion_fee AS gap
    FROM staged
)
GROUP BY ALL
