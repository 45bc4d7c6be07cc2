SELECT
    strftime(pickup_date, '%Y-%m') AS pickup_month,
    vendorid,
    component,
    count(*) FILTER (amount > 0) AS charged_trips,
    sum(greatest(amount, 0))::DECIMAL(20, 2) AS collected,
    sum(greatest(-amount, 0))::DECIMAL(20, 2) AS refunded,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS net_amount
FROM staged
UNPIVOT INCLUDE NULLS (
    amount FOR component IN (
        extra, mta_tax, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee,
        cbd_congestion_fee
    )
)
GROUP BY ALL
