"""Jobs over the raw input tables: each function takes (spark, data_dir) and returns a DataFrame."""
