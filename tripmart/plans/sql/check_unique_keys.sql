WITH month_days AS (
    SELECT
        file_month,
        unnest(generate_series(min(pickup_date), max(dropoff_dt)::DATE, INTERVAL 1 DAY)) AS day
    FROM staged
    GROUP BY file_month
),
month_places AS (
    SELECT DISTINCT file_month, location_id, [borough, zone_name, service_zone] AS labels
    FROM trip_ends
    JOIN locations USING (borough, zone_name, service_zone)
),
appended(key_name, file_month, value) AS (
    SELECT 'dim_date.date_key', file_month, [day::VARCHAR] FROM month_days
    UNION ALL SELECT 'dim_location.location_id', file_month, [location_id::TEXT] FROM month_places
    UNION ALL SELECT 'dim_location.labels', file_month, labels FROM month_places
    UNION ALL SELECT DISTINCT key_name, file_month, value
    FROM staged, LATERAL (
        VALUES
            ('dim_vendor.vendor_code', IF(vendorid IN (1, 2, 7), [vendor_name], NULL)),
            ('dim_vendor.vendor_name', [vendor_name]),
            ('dim_rate_code.description', [rate_code_desc]),
            ('dim_payment_type.description', [payment_type_desc]),
            ('dim_trip_characteristics.flags', [
                store_and_forward, is_airport_trip, is_cbd_trip, is_congestion_surcharge
            ]::VARCHAR[]),
            ('fact_trip.trip_id', [trip_id::VARCHAR]),
            ('fact_daily_zone_vendor.cell', [
                pickup_date::VARCHAR, vendor_name, pu_borough, pu_zone, pu_service_zone
            ])
    ) AS keys(key_name, value)
)
SELECT
    key_name,
    coalesce(sum(uses), 0)::BIGINT AS checked_rows,
    count(*) FILTER (uses > 1) AS repeated_keys,
    coalesce(sum(uses - 1), 0)::BIGINT AS surplus_rows
FROM unnest([
    'dim_date.date_key', 'dim_vendor.vendor_code', 'dim_vendor.vendor_name',
    'dim_location.location_id', 'dim_location.labels', 'dim_rate_code.description',
    'dim_payment_type.description', 'dim_trip_characteristics.flags', 'fact_trip.trip_id',
    'fact_daily_zone_vendor.cell'
]) AS declared(key_name)
LEFT JOIN (
    SELECT key_name, count(*) AS uses FROM appended WHERE value IS NOT NULL GROUP BY key_name, value
) USING (key_name)
GROUP BY key_name
