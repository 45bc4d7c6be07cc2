WITH sound AS (
    SELECT
        *,
        (vendorid, pulocationid, dolocationid, trip_distance, total_amount)::VARCHAR AS ride,
        lag(pickup_dt) OVER (PARTITION BY ride ORDER BY pickup_dt) AS pickup_before
    FROM staged_editions
    WHERE edition = 'corrected'
),
chained AS (
    SELECT
        *,
        count(*) FILTER (pickup_dt - pickup_before > INTERVAL 60 SECOND)
            OVER (PARTITION BY ride ORDER BY pickup_dt) AS chain
    FROM sound
),
grouped AS (SELECT *, min(trip_id) OVER (PARTITION BY ride, chain) AS group_id FROM chained),
single AS (
    SELECT
        trip_id,
        total_amount,
        (vendorid, pickup_dt, dropoff_dt, pulocationid, dolocationid, abs(total_amount))::VARCHAR
            AS bill,
        row_number() OVER (PARTITION BY bill, sign(total_amount) ORDER BY trip_id) AS nth
    FROM grouped
    WHERE trip_id = group_id
),
unsound AS (
    SELECT trip_id, 'withdrawn' AS outcome, total_amount
    FROM raw_trips
    WHERE trip_id NOT IN (SELECT trip_id FROM merged_trips)
    UNION ALL
    SELECT trip_id, 'rejected', total_amount
    FROM merged_trips
    WHERE trip_id NOT IN (SELECT trip_id FROM sound)
)
SELECT trip_id, 'duplicate' AS outcome, group_id AS other_trip_id, total_amount
FROM grouped
WHERE trip_id <> group_id
UNION ALL
SELECT
    own.trip_id,
    CASE
        WHEN other.trip_id IS NOT NULL THEN 'reversed'
        WHEN own.total_amount < 0 THEN 'open_refund'
        ELSE 'settled'
    END,
    other.trip_id,
    own.total_amount
FROM single AS own
LEFT JOIN single AS other
    ON other.bill = own.bill AND other.nth = own.nth AND other.total_amount <> own.total_amount
UNION ALL
SELECT
    trip_id,
    outcome,
    NULL,
    TRY_CAST(round(TRY_CAST(
        IF(isfinite(total_amount), total_amount, 0)::VARCHAR AS DECIMAL(32, 18)
    ), 2) AS DECIMAL(10, 2))
FROM unsound
