WITH uses AS (
    SELECT
        trip_id,
        (pickup_date, vendor_name, pu_borough, pu_zone, pu_service_zone) AS cell,
        pickup_date BETWEEN '2025-06-01' AND '2025-06-30' AS is_older,
        members.*
    FROM staged, LATERAL (
        VALUES
            ('pickup_date', 'date', [pickup_date::VARCHAR]),
            ('dropoff_date', 'date', [dropoff_dt::DATE::VARCHAR]),
            ('pickup_time', 'fixed', []),
            ('dropoff_time', 'fixed', []),
            ('vendor', 'vendor', [vendor_name]),
            ('pickup_location', 'location', [pu_borough, pu_zone, pu_service_zone]),
            ('dropoff_location', 'location', [do_borough, do_zone, do_service_zone]),
            ('rate_code', 'rate', [rate_code_desc]),
            ('payment_type', 'payment', [payment_type_desc]),
            ('trip_characteristics', 'flags', [
                store_and_forward, is_airport_trip, is_cbd_trip, is_congestion_surcharge
            ]::VARCHAR[]),
            ('passenger_group', 'fixed', [])
    ) AS members(key_name, dimension, member)
),
known AS (SELECT DISTINCT dimension, member, true AS is_known FROM uses WHERE is_older),
judged AS (
    SELECT
        *,
        CASE dimension
            WHEN 'fixed' THEN true
            WHEN 'date' THEN member
                BETWEEN (SELECT min(member) FROM known WHERE dimension = 'date')
                AND (SELECT max(member) FROM known WHERE dimension = 'date')
            ELSE is_known
        END IS NOT TRUE AS is_orphan
    FROM uses
    LEFT JOIN known USING (dimension, member)
),
fact_rows AS (
    SELECT 'fact_trip' AS table_name, key_name, cell, member, is_orphan FROM judged
    UNION ALL
    SELECT DISTINCT 'fact_daily_zone_vendor', key_name, cell, member, is_orphan FROM judged
)
SELECT
    table_name,
    key_name,
    count(member) AS checked_rows,
    count(*) FILTER (is_orphan) AS orphan_rows,
    count(DISTINCT member) FILTER (is_orphan) AS missing_members
FROM (
    SELECT 'fact_trip', unnest([
        'pickup_date', 'dropoff_date', 'pickup_time', 'dropoff_time', 'vendor', 'pickup_location',
        'dropoff_location', 'rate_code', 'payment_type', 'trip_characteristics', 'passenger_group'
    ])
    UNION ALL
    SELECT 'fact_daily_zone_vendor', unnest(['pickup_date', 'vendor', 'pickup_location'])
) AS declared(table_name, key_name)
LEFT JOIN fact_rows USING (table_name, key_name)
GROUP BY ALL
