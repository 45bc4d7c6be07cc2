-- The trips are worked out anew as of every date on which anything became known.
WITH messages AS (
    SELECT received_at::DATE AS since, 'upsert' AS change_kind, * FROM raw_trips
    UNION ALL BY NAME
    SELECT issued_at::DATE AS since, * FROM trip_corrections
    WHERE change_kind IN ('upsert', 'delete')
),
versions AS MATERIALIZED (
    SELECT
        trip_id,
        since,
        row_number() OVER (ORDER BY issued_at NULLS FIRST, correction_id) AS standing,
        IF(
            change_kind = 'upsert' AND passenger_count IS NOT NULL
                AND date_trunc('second', tpep_pickup_datetime)
                    < date_trunc('second', tpep_dropoff_datetime),
            tpep_pickup_datetime::DATE,
            NULL
        ) AS pickup_date,
        TRY_CAST(round(TRY_CAST(total_amount::VARCHAR AS DECIMAL(32, 18)), 2) AS DECIMAL(10, 2))
            AS total
    FROM messages
),
dates AS (SELECT DISTINCT since AS known_on FROM versions),
known AS (
    SELECT known_on, pickup_date, total
    FROM (
        SELECT known_on, max(standing) AS standing
        FROM dates
        JOIN versions ON since <= known_on
        GROUP BY known_on, trip_id
    )
    JOIN versions USING (standing)
),
figures AS (
    SELECT pickup_date, known_on, count(known.known_on) AS trips, coalesce(sum(total), 0) AS revenue
    FROM (SELECT DISTINCT pickup_date FROM versions)
    CROSS JOIN dates
    LEFT JOIN known USING (pickup_date, known_on)
    GROUP BY pickup_date, known_on
),
changes AS (
    SELECT
        *,
        trips - lag(trips, 1, 0) OVER earlier AS trips_change,
        revenue - lag(revenue, 1, 0) OVER earlier AS revenue_change
    FROM figures
    WINDOW earlier AS (PARTITION BY pickup_date ORDER BY known_on)
)
SELECT
    pickup_date,
    known_on,
    lead(known_on) OVER (PARTITION BY pickup_date ORDER BY known_on) AS superseded_on,
    trips,
    revenue::DECIMAL(20, 2) AS revenue,
    trips_change,
    revenue_change::DECIMAL(20, 2) AS revenue_change
FROM changes
WHERE trips_change <> 0 OR revenue_change <> 0
