-- The lookup with its two placeholder zones completed, one after the other.
SELECT
    locationid,
    IF(zone_name = 'Outside of City', zone_name, borough) AS borough,
    zone_name,
    IF(zone_name = 'Outside of City', zone_name, service_zone) AS service_zone
FROM (
    SELECT * REPLACE (
        IF(borough = 'Unknown', borough, zone_name) AS zone_name,
        IF(borough = 'Unknown', borough, service_zone) AS service_zone
    )
    FROM taxi_zones
)
