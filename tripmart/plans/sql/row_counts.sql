SELECT
    file_month,
    count(*) AS rows_read,
    count(*) - count(received.passenger_count) AS no_passengers,
    count(received.passenger_count) AS prepared,
    count(received.passenger_count) - count(pickup_date) AS bad_times,
    count(pickup_date) AS staged,
    count(*) FILTER (strftime(pickup_date, '%Y-%m') <> file_month) AS other_month,
    count(DISTINCT (pickup_date, vendor_name, pu_borough, pu_zone, pu_service_zone))
        FILTER (pickup_date IS NOT NULL) AS daily_cells
FROM raw_trips AS received
LEFT JOIN staged USING (trip_id, file_month)
GROUP BY file_month
