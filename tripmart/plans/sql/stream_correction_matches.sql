SELECT
    correction_id,
    trip_id,
    matched,
    IF(matched, received_total, NULL) AS old_total,
    restated_total AS new_total,
    (new_total - old_total)::DECIMAL(11, 2) AS total_change
FROM (
    SELECT
        * EXCLUDE (received_total, restated_total),
        TRY_CAST(IF(isfinite(COLUMNS('_total')), COLUMNS('_total'), 0)::VARCHAR AS DECIMAL(10, 2))
    FROM (
        SELECT DISTINCT
            correction_id,
            trip_id,
            (issued_at - received_at BETWEEN INTERVAL '-1 day' AND INTERVAL '7 days') IS TRUE
                AS matched,
            raw_trips.total_amount AS received_total,
            trip_corrections.total_amount AS restated_total
        FROM trip_corrections
        LEFT JOIN raw_trips USING (trip_id)
        WHERE change_kind = 'upsert'
    )
)
