SELECT
    pulocationid,
    dolocationid,
    hour(pickup_dt)::INT AS hour,
    count(*) AS trips,
    sum(count(*)) OVER ()::BIGINT AS all_trips
FROM staged
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY 1, 2, 3
QUALIFY trips >= 0.0004 * all_trips
