SELECT 'current' AS layout, * EXCLUDE (received_at) FROM raw_trips
UNION ALL BY NAME
SELECT 'legacy' AS layout, * FROM legacy_as_current
