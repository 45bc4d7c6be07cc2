SELECT
    field_name,
    code,
    count(*) AS row_count,
    min(received_at) AS first_received_at,
    max(received_at) AS last_received_at
FROM raw_trips
UNPIVOT INCLUDE NULLS (
    code FOR field_name IN (vendorid, ratecodeid, payment_type, pulocationid, dolocationid)
)
WHERE CASE field_name
    WHEN 'vendorid' THEN code IN (1, 2, 7)
    WHEN 'ratecodeid' THEN code BETWEEN 1 AND 6 OR code = 99
    WHEN 'payment_type' THEN code BETWEEN 0 AND 6
    ELSE code IN (SELECT locationid FROM taxi_zones)
END IS NOT TRUE
GROUP BY ALL
