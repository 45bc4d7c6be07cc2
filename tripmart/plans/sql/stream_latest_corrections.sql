SELECT
    trip_id,
    correction_id,
    issued_at,
    change_kind = 'delete' AS is_deleted,
    IF(is_deleted, NULL, total_amount) AS total_amount,
    (
        SELECT count(DISTINCT other.correction_id)
        FROM trip_corrections AS other
        WHERE other.trip_id = winner.trip_id AND other.change_kind IN ('upsert', 'delete')
    ) AS corrections
FROM winning_corrections AS winner
