-- The daily fact of the received trips.
SELECT * EXCLUDE (edition, file_months) FROM daily_editions WHERE edition = 'received'
