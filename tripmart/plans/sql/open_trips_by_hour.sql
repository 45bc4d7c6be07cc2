SELECT
    pickup_date AS full_date,
    pu_borough AS borough,
    hour,
    count(*) FILTER (
        dropoff_dt::DATE = pickup_date AND 60 * hour BETWEEN pickup_time_key AND dropoff_time_key
    ) AS open_trips
FROM (SELECT *, unnest(range(24))::INT AS hour FROM staged)
GROUP BY ALL
