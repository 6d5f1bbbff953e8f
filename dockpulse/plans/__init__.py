"""Named jobs. Each takes (spark, data_dir), reads the tables it needs from that
folder and returns a DataFrame; reference SQL for DuckDB, where a job has one,
sits beside it as a module constant named after what it computes."""
