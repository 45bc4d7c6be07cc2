SELECT
    passenger_group_code,
    time_bucket,
    isodow(pickup_dt) > 5 AS is_weekend,
    count(*) AS trips,
    count(*) FILTER (tip_amount > 0) AS tipped_trips,
    sum(tip_amount)::DECIMAL(20, 2) AS tips,
    sum(total_amount - tip_amount)::DECIMAL(20, 2) AS net_amount,
    sum(tip_amount) / sum(total_amount - tip_amount) AS tip_rate
FROM staged
JOIN day_minutes ON time_key = pickup_time_key
WHERE payment_type = 1 AND tip_amount >= 0 AND tip_amount < total_amount
GROUP BY ALL
