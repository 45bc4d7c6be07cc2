SELECT
    date_key // 10000 AS year,
    (date_key // 100 % 100 + 2) // 3 AS quarter,
    date_key // 100 % 100 AS month,
    count(DISTINCT date_key) AS active_days,
    sum(trips_count)::BIGINT AS trips,
    sum(total_total_amount)::DECIMAL(20, 2) AS revenue,
    sum(open_trips_at_peak_hour_morning) / active_days AS avg_open_morning,
    sum(open_trips_at_peak_hour_night) / active_days AS avg_open_night,
    max(max_simultaneous_trips) AS highest_cell_peak
FROM daily_cells
GROUP BY ROLLUP (1, 2, 3)
HAVING active_days > 0
