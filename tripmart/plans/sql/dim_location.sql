SELECT * EXCLUDE (first_file_month, last_file_month) FROM locations
