-- The one message that counts for each corrected trip.
SELECT *
FROM trip_corrections
WHERE change_kind IN ('upsert', 'delete')
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY issued_at DESC, correction_id DESC) = 1
