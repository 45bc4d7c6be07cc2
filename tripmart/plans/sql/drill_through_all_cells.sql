SELECT
    trip_id, pickup_date_key, pu_borough, pu_zone, pu_service_zone,
    row_number() OVER (cell ORDER BY total_amount DESC NULLS LAST, trip_id)::INT AS place,
    total_amount,
    count(*) OVER cell AS group_trips,
    sum(total_amount) OVER cell::DECIMAL(20, 2) AS group_revenue
FROM staged
WINDOW cell AS (PARTITION BY pickup_date_key, pu_borough, pu_zone, pu_service_zone)
QUALIFY place <= 50
