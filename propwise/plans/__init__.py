"""The named jobs.  Each is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is the folder holding the landing tables as ``<name>.parquet``.
Modules group jobs by the table they mainly work on; where a job's result can
be stated in SQL, the module keeps that SQL beside it as a constant named for
what it computes (written for DuckDB over views named after the tables).
"""
