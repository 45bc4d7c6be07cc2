-- The size and revenue of each warehouse table, were it loaded from one source of trips.
WITH trips AS (
    SELECT
        edition,
        count(*) AS trips,
        sum(total_amount) AS revenue,
        max(dropoff_dt)::DATE - min(pickup_date) + 1 AS days,
        count(DISTINCT vendor_name) AS vendors,
        list_unique(
            list(DISTINCT [pu_borough, pu_zone, pu_service_zone])
            || list(DISTINCT [do_borough, do_zone, do_service_zone])
        )::BIGINT AS places,
        count(DISTINCT rate_code_desc) AS rates,
        count(DISTINCT payment_type_desc) AS payments,
        count(DISTINCT (store_and_forward, is_airport_trip, is_cbd_trip, is_congestion_surcharge))
            AS flag_sets,
        count(DISTINCT (pickup_date, vendor_name, pu_borough, pu_zone, pu_service_zone)) AS cells
    FROM staged_editions
    GROUP BY edition
)
SELECT
    edition,
    table_name,
    coalesce(row_count, 0) AS row_count,
    IF(table_name LIKE 'dim%', NULL, coalesce(revenue, 0))::DECIMAL(20, 2) AS total_amount
FROM (VALUES ('received'), ('lines')) AS editions(edition)
LEFT JOIN trips USING (edition),
LATERAL (
    VALUES
        ('stg_trip', trips), ('dim_date', days), ('dim_time_of_day', 1440),
        ('dim_vendor', vendors), ('dim_location', places), ('dim_rate_code', rates),
        ('dim_payment_type', payments), ('dim_passenger_group', 5),
        ('dim_trip_characteristics', flag_sets), ('fact_trip', trips),
        ('fact_daily_zone_vendor', cells)
) AS sizes(table_name, row_count)
