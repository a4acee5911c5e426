-- Every stored label with its canonical form.
SELECT table_name, column_name, row_id, raw_value, canonical FROM label_cells
