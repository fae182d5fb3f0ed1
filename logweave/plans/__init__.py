"""Named jobs: each function takes (spark, data_dir[, parameters]) and returns a DataFrame."""
