SELECT * EXCLUDE (edition) FROM table_totals WHERE edition = 'received'
