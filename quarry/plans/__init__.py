"""Named analyses, one module per subject area.

Each analysis is a function of canonical DataFrames; each has a companion
``*_job(spark, data_dir)`` that reads the raw tables from ``data_dir`` and
runs it.  Where an analysis's result can be stated in SQL, the module holds
that SQL as a ``*_SQL`` constant: it is the reference the tests compare the
Spark plan with, run by DuckDB over the same Parquet tables.
"""
