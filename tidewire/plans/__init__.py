"""End-to-end jobs.  Each takes a SparkSession and the folder holding the input
tables (``frames.parquet``, ``capture_lines.parquet``, ``landed_events.parquet``,
``feed_configs.parquet``) and returns a DataFrame."""
