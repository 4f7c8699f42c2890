"""Named queries and end-to-end jobs, each a function of (spark, data_dir)."""
