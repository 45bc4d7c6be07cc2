-- The valid received trips.
SELECT * FROM staged_editions WHERE edition = 'received'
