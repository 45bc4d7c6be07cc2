SELECT * FROM repaired_zones
