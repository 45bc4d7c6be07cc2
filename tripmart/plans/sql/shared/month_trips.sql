-- The valid trips of the reporting month.
SELECT * FROM staged WHERE pickup_date BETWEEN '2025-07-01' AND '2025-07-31'
