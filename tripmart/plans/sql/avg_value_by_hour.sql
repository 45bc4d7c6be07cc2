SELECT hour, avg_total FROM busiest_hours ORDER BY hour
