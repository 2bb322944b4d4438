"""Jobs and queries over a data folder; each entry point takes (spark, data_dir)."""
