WITH lengths AS (
    FROM (SELECT length(COLUMNS(*)::VARCHAR) FROM stage_processed_trips)
    UNPIVOT INCLUDE NULLS (width FOR column_name IN (*))
)
SELECT
    column_name,
    max_width,
    count(lengths.column_name) AS checked_rows,
    count(lengths.column_name) - count(width) AS null_rows,
    count(*) FILTER (width > max_width) AS too_long_rows
FROM (
    SELECT 'vendor_name', 100
    UNION ALL SELECT unnest(['rate_code_desc', 'payment_type_desc']), 50
    UNION ALL SELECT unnest(['pu_zone', 'do_zone']), 120
    UNION ALL SELECT unnest(['pu_borough', 'do_borough', 'pu_service_zone', 'do_service_zone']), 60
    UNION ALL SELECT unnest([
        'trip_distance', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
        'improvement_surcharge', 'total_amount', 'congestion_surcharge', 'airport_fee',
        'cbd_congestion_fee', 'trip_duration_minutes', 'total_surcharges', 'net_amount_excl_tips'
    ]), NULL
) AS declared(column_name, max_width)
LEFT JOIN lengths USING (column_name)
GROUP BY column_name, max_width
