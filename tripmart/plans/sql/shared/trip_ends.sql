-- Each valid trip twice, under the labels of its pickup and of its dropoff.
SELECT pu_borough AS borough, pu_zone AS zone_name, pu_service_zone AS service_zone, * FROM staged
UNION ALL
SELECT do_borough, do_zone, do_service_zone, * FROM staged
