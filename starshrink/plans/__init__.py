"""Jobs: each takes (spark, data_dir, ...) and returns a DataFrame; reference_sql states many of their results."""
