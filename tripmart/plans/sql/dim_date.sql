SELECT
    strftime(d, '%Y%m%d')::INT AS date_key,
    d::DATE AS full_date,
    day(d)::TINYINT AS day,
    month(d)::TINYINT AS month,
    monthname(d) AS month_name,
    quarter(d)::TINYINT AS quarter,
    year(d)::SMALLINT AS year,
    isodow(d)::TINYINT AS day_of_week_number,
    dayname(d) AS day_of_week_name,
    isodow(d) > 5 AS is_weekend
FROM (
    SELECT unnest(generate_series(min(pickup_date), max(dropoff_dt)::DATE, INTERVAL 1 DAY)) AS d
    FROM staged
)
