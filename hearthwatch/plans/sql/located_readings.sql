SELECT * FROM located_rows
