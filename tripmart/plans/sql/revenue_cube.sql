SELECT
    strftime(pickup_date, '%Y-%m') AS pickup_month,
    pu_borough AS borough,
    vendor_name,
    payment_type_desc,
    count(*) AS trips,
    sum(total_amount)::DECIMAL(20, 2) AS revenue,
    sum(tip_amount)::DECIMAL(20, 2) AS tips,
    count(DISTINCT pickup_date) AS active_days
FROM staged
GROUP BY CUBE (1, 2, 3, 4)
HAVING trips > 0
