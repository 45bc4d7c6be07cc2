SELECT
    pulocationid,
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS trips,
    sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM (
    SELECT
        *,
        time_bucket(INTERVAL 15 MINUTE, pickup_dt) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM staged
    WHERE pulocationid IS NOT NULL AND received_at BETWEEN pickup_dt AND pickup_dt + INTERVAL 6 HOUR
)
GROUP BY ALL
