SELECT hour, trips FROM busiest_hours ORDER BY hour
