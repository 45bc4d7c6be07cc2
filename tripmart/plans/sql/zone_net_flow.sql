SELECT
    *,
    arrivals - departures AS net_flow,
    sum(arrivals - departures)
        OVER (PARTITION BY locationid, hour_start::DATE ORDER BY hour_start)::BIGINT AS day_balance
FROM (
    SELECT
        locationid,
        date_trunc('hour', moment) AS hour_start,
        count(*) FILTER (way = 'out') AS departures,
        count(*) FILTER (way = 'in') AS arrivals
    FROM (
        SELECT pulocationid, pickup_dt, 'out' FROM staged
        UNION ALL
        SELECT dolocationid, dropoff_dt, 'in' FROM staged
    ) AS ends(locationid, moment, way)
    WHERE locationid IS NOT NULL
    GROUP BY ALL
)
