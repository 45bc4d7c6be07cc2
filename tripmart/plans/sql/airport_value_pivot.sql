SELECT
    hour,
    any_value(avg_total) FILTER (day_of_week_name = 'Saturday') AS saturday,
    any_value(avg_total) FILTER (day_of_week_name = 'Sunday') AS sunday
FROM airport_weekend_nights
GROUP BY hour
ORDER BY hour
