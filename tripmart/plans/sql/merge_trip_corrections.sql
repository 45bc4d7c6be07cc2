SELECT * FROM merged_trips
