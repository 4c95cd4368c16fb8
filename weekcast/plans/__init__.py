"""Runnable jobs.  Each job is a function ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds the raw Parquet tables (``daily_sales.parquet``, ...).
Jobs that have an exact SQL statement of their result keep it beside the
job as a ``*_SQL`` constant (DuckDB dialect, tables as views under their
names); the tests compare the two.
"""
