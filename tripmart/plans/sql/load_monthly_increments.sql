SELECT * EXCLUDE (edition) FROM daily_editions WHERE edition = 'received'
