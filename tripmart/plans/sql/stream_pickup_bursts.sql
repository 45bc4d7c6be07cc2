SELECT
    pulocationid, min(pickup_dt) AS first_pickup, max(pickup_dt) AS last_pickup, count(*) AS trips
FROM (
    SELECT
        *, count(*) FILTER (gap > 600) OVER (PARTITION BY pulocationid ORDER BY pickup_dt) AS burst
    FROM (
        SELECT
            pulocationid,
            pickup_dt,
            epoch(pickup_dt - lag(pickup_dt) OVER (PARTITION BY pulocationid ORDER BY pickup_dt))
                AS gap
        FROM staged
        WHERE pulocationid IS NOT NULL
    )
)
GROUP BY pulocationid, burst
