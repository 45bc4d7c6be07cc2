-- The daily fact of the corrected trips.
SELECT * EXCLUDE (edition, file_months) FROM daily_editions WHERE edition = 'corrected'
