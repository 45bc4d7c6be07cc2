SELECT changed.*, IF(before.trips_count IS NULL, 'inserted', 'updated') AS cell_change
FROM (SELECT * FROM corrected_cells EXCEPT SELECT * FROM daily_cells) AS changed
LEFT JOIN daily_cells AS before USING (date_key, vendor_name, pu_borough, pu_zone, pu_service_zone)
UNION ALL BY NAME
SELECT date_key, vendor_name, pu_borough, pu_zone, pu_service_zone, 'deleted' AS cell_change
FROM daily_cells
ANTI JOIN corrected_cells USING (date_key, vendor_name, pu_borough, pu_zone, pu_service_zone)
