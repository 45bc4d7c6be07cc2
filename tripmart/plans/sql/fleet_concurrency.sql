WITH busy AS (
    SELECT vendorid, minute_start, count(*) AS open_trips
    FROM (
        SELECT
            vendorid,
            unnest(range(
                greatest(date_trunc('minute', pickup_dt), TIMESTAMP '2025-07-01'),
                least(date_trunc('minute', dropoff_dt), TIMESTAMP '2025-08-01'),
                INTERVAL 1 MINUTE
            )) AS minute_start
        FROM staged
    )
    GROUP BY ALL
)
SELECT vendorid, minute_start, sum(open_trips)::BIGINT AS open_trips
FROM (
    SELECT * FROM busy
    UNION ALL
    SELECT
        vendorid,
        unnest(range(TIMESTAMP '2025-07-01', TIMESTAMP '2025-08-01', INTERVAL 1 MINUTE)),
        0
    FROM (SELECT DISTINCT vendorid FROM busy)
)
GROUP BY ALL
