WITH states AS (
    SELECT NULL::DATE AS valid_from, * FROM taxi_zones
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id)
    FROM zone_changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY locationid, valid_from)
),
versions AS (
    SELECT *
    FROM states
    QUALIFY [borough, zone_name, service_zone] IS DISTINCT FROM
        lag([borough, zone_name, service_zone])
        OVER (PARTITION BY locationid ORDER BY valid_from NULLS FIRST)
)
SELECT
    *,
    row_number() OVER in_order::INT AS version_no,
    lead(valid_from) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current
FROM versions
WINDOW in_order AS (PARTITION BY locationid ORDER BY valid_from NULLS FIRST)
