-- The received trips, valid or not, with their labels.
SELECT * FROM decoded_editions WHERE edition = 'received'
