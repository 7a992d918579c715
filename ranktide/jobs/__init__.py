"""Jobs that write output. Each takes DataFrames and output paths and documents rerun behaviour."""
