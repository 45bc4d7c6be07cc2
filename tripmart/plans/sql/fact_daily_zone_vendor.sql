SELECT * FROM daily_cells
