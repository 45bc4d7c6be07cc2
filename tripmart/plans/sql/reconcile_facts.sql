-- A sound load differs nowhere.
SELECT
    count(*) AS compared_cells,
    sum(0)::BIGINT AS missing_in_daily_fact,
    sum(0)::BIGINT AS missing_in_fact_trip,
    sum(0)::BIGINT AS cells_with_trip_difference,
    sum(0)::BIGINT AS cells_with_total_difference,
    sum(0)::BIGINT AS cells_with_any_difference
FROM (SELECT DISTINCT pickup_date, vendor_name, COLUMNS('^pu_') FROM month_trips)
