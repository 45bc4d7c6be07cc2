-- The received, the corrected and the legacy trips, with their codes' labels and their zones.
SELECT
    trips.*,
    CASE vendorid
        WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'Curb Mobility, LLC'
        WHEN 7 THEN 'Helix' ELSE 'nan'
    END AS vendor_name,
    CASE ratecodeid
        WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
        WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare'
        WHEN 6 THEN 'Group ride' WHEN 99 THEN 'Null/unknown' ELSE 'nan'
    END AS rate_code_desc,
    CASE payment_type
        WHEN 0 THEN 'Flex Fare trip' WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
        WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown'
        WHEN 6 THEN 'Voided trip' ELSE 'nan'
    END AS payment_type_desc,
    pickup.borough AS pu_borough,
    pickup.zone_name AS pu_zone,
    pickup.service_zone AS pu_service_zone,
    dropoff.borough AS do_borough,
    dropoff.zone_name AS do_zone,
    dropoff.service_zone AS do_service_zone,
    date_trunc('second', tpep_pickup_datetime) AS pickup_dt,
    date_trunc('second', tpep_dropoff_datetime) AS dropoff_dt
FROM (
    SELECT 'received' AS edition, * FROM raw_trips
    UNION ALL BY NAME SELECT 'corrected' AS edition, * FROM merged_trips
    UNION ALL BY NAME SELECT 'legacy' AS edition, * FROM legacy_as_current
) AS trips
LEFT JOIN repaired_zones AS pickup ON pickup.locationid = pulocationid
LEFT JOIN repaired_zones AS dropoff ON dropoff.locationid = dolocationid
