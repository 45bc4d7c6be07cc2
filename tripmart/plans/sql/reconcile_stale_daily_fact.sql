SELECT
    strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS full_date,
    count(*) AS compared_cells,
    count(*) - count(stale.trips_count) AS missing_in_daily_fact,
    count(*) - count(fresh.trips_count) AS missing_in_fact_trip,
    count(*) FILTER (stale.trips_count IS DISTINCT FROM fresh.trips_count)
        AS cells_with_trip_difference,
    count(*) FILTER (ifnull(stale.total_total_amount, 0) <> ifnull(fresh.total_total_amount, 0))
        AS cells_with_total_difference,
    count(*) FILTER (
        stale.trips_count IS DISTINCT FROM fresh.trips_count
        OR ifnull(stale.total_total_amount, 0) <> ifnull(fresh.total_total_amount, 0)
    ) AS cells_with_any_difference
FROM daily_cells AS stale
FULL JOIN corrected_cells AS fresh
    USING (date_key, vendor_name, pu_borough, pu_zone, pu_service_zone)
WHERE date_key // 100 = 202507
GROUP BY ALL
