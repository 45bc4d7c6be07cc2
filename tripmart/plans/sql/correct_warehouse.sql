SELECT * FROM corrected_cells
