WITH RECURSIVE rides AS (
    SELECT
        trip_id,
        pickup_dt,
        (vendorid, pulocationid, dolocationid, trip_distance, total_amount)::VARCHAR AS ride
    FROM staged
),
links AS (
    SELECT a.trip_id, b.trip_id AS other_id
    FROM rides AS a
    JOIN rides AS b ON a.ride = b.ride AND a.trip_id <> b.trip_id
    WHERE abs(date_diff('second', a.pickup_dt, b.pickup_dt)) <= 60
),
reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.trip_id, links.other_id
    FROM reached
    JOIN links ON links.trip_id = reached.other_id
)
SELECT
    trip_id,
    min(other_id) AS group_id,
    count(*) AS group_size,
    min(other_id) < trip_id AS is_surplus
FROM reached
GROUP BY trip_id
