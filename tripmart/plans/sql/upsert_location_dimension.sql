SELECT * REPLACE (row_number() OVER (ORDER BY first_file_month, location_key)::INT AS location_key)
FROM locations
