WITH hours AS (
    SELECT pulocationid, date_trunc('hour', pickup_dt) AS hour_start, count(*) AS trips
    FROM staged
    WHERE pulocationid IS NOT NULL
    GROUP BY ALL
)
SELECT *, trips - usual_trips AS extra_trips
FROM (
    SELECT now.pulocationid, now.hour_start, now.trips, avg(coalesce(past.trips, 0)) AS usual_trips
    FROM (SELECT *, hour_start - to_days(unnest([7, 14, 21, 28])) AS earlier FROM hours) AS now
    LEFT JOIN hours AS past ON past.pulocationid = now.pulocationid AND past.hour_start = earlier
    GROUP BY ALL
)
WHERE hour_start::DATE BETWEEN '2025-07-01' AND '2025-08-31'
    AND trips >= greatest(5, 3 * usual_trips)
