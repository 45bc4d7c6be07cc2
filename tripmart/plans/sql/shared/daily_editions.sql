-- The daily fact of every source of trips. The peak is counted out at each pickup minute.
SELECT
    * EXCLUDE (spans),
    list_max(list_transform(spans, lambda moment: len(list_filter(
        spans, lambda span: span.opens <= moment.opens AND span.closes > moment.opens
    )))) AS max_simultaneous_trips
FROM (
    SELECT
        edition, pickup_date_key AS date_key, vendor_name, pu_borough, pu_zone, pu_service_zone,
        count(*) AS trips_count,
        sum(trip_distance)::DECIMAL(14, 3) AS total_trip_distance,
        sum(COLUMNS('^(fare|total|tip|tolls)_amount'))::DECIMAL(14, 2) AS "total_\1_amount",
        sum(trip_duration_minutes)::DECIMAL(14, 2) AS total_duration_minutes,
        count(*) FILTER (540 BETWEEN pickup_time_key AND closes) AS open_trips_at_peak_hour_morning,
        count(*) FILTER (1080 BETWEEN pickup_time_key AND closes) AS open_trips_at_peak_hour_night,
        count(DISTINCT file_month)::INT AS file_months,
        list({'opens': pickup_time_key, 'closes': coalesce(closes, 1440)}) AS spans
    FROM (
        SELECT *, IF(dropoff_date_key = pickup_date_key, dropoff_time_key, NULL) AS closes
        FROM staged_editions
    )
    GROUP BY edition, pickup_date_key, vendor_name, pu_borough, pu_zone, pu_service_zone
)
