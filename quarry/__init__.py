"""quarry: product-analytics and exploratory-analysis jobs on Spark.

The package is organised by what a piece of code operates on:

* ``quarry.functions`` - column expressions (parsing, labelling, rounding,
  Student's t p-values) that stay inside whole-stage code generation.
* ``quarry.operators`` - DataFrame-to-DataFrame building blocks (cleaning,
  joins, aggregation, reshaping, profiling, outliers, statistical tests).
* ``quarry.sources`` - readers for the raw inputs (Parquet tables, CSV,
  directories of zipped CSV) and idempotent table writers.
* ``quarry.plans`` - the named analyses, one module per subject area, each
  with a ``*_job(spark, data_dir)`` entry that reads the raw tables.
* ``quarry.streaming`` - the incremental form of the donation feed ingest.
"""

__version__ = "0.1.0"
