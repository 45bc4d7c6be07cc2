SELECT
    * EXCLUDE (speeds),
    speeds[(trips + 9) // 10] AS p10_mph,
    speeds[(trips + 1) // 2] AS p50_mph,
    speeds[(9 * trips + 9) // 10] AS p90_mph
FROM (
    SELECT
        pu_borough AS borough,
        isodow(pickup_dt) > 5 AS is_weekend,
        hour(pickup_dt)::INT AS hour,
        count(*) AS trips,
        list(average_speed_mph ORDER BY average_speed_mph) AS speeds
    FROM staged
    WHERE average_speed_mph > 0
    GROUP BY ALL
)
