WITH metered AS (
    SELECT trip_id, fare_amount, ratecodeid, floor(trip_distance) AS miles
    FROM staged
    WHERE fare_amount > 0 AND trip_distance > 0
),
usual AS (
    SELECT
        ratecodeid,
        miles,
        list(fare_amount ORDER BY fare_amount)[(count(*) + 3) // 4] AS q1,
        list(fare_amount ORDER BY fare_amount)[(3 * count(*) + 3) // 4] AS q3,
        count(*) AS group_trips
    FROM metered
    GROUP BY ratecodeid, miles
)
SELECT
    trip_id, fare_amount, q1, q3, group_trips,
    CASE
        WHEN fare_amount > q3 + 3 * (q3 - q1) THEN 'high'
        WHEN fare_amount < q1 - 3 * (q3 - q1) THEN 'low'
    END AS side
FROM metered
JOIN usual USING (ratecodeid, miles)
WHERE group_trips >= 20 AND side IS NOT NULL
