SELECT
    pu_borough AS borough,
    count(*) FILTER (payment_type = 2) AS trips_cash,
    count(*) FILTER (payment_type = 1) AS trips_card,
    count(*) AS trips_total
FROM month_trips
GROUP BY ALL
ORDER BY trips_total DESC, borough
