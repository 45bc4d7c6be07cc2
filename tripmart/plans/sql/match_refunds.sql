WITH numbered AS (
    SELECT
        trip_id,
        total_amount,
        (vendorid, pickup_dt, dropoff_dt, pulocationid, dolocationid, abs(total_amount))::VARCHAR
            AS ride,
        row_number() OVER (PARTITION BY ride, sign(total_amount) ORDER BY trip_id) AS nth
    FROM staged
)
SELECT refund.trip_id AS refund_trip_id, charge.trip_id AS charge_trip_id, refund.total_amount
FROM numbered AS refund
LEFT JOIN numbered AS charge
    ON charge.ride = refund.ride AND charge.nth = refund.nth AND charge.total_amount > 0
WHERE refund.total_amount < 0
