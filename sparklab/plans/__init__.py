"""End-to-end jobs.  Each is a function ``(spark, data_dir) -> DataFrame``
that reads the Parquet tables it needs from ``data_dir``.  Where a job's
result can be stated in SQL, the module keeps that SQL beside it as a
constant, written for DuckDB over views named after the tables."""
