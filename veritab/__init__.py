"""veritab: clean, query, grade and compare tabular data with PySpark.

The library turns dirty order exports into typed tables, answers shop and
sales questions with joins, aggregates and windows, grades cleaned files and
SQL answers against expected results, and keeps per-session attempt
summaries in batch, as merges or as streams.  Every job is a DataFrame plan
that Spark partitions and shuffles; no job collects its input to the driver.

Subpackages:

- ``sources``   table and CSV readers/writers, guarded SQL, data generators
- ``functions`` reusable column expressions (strip, numerals, casing)
- ``operators`` DataFrame -> DataFrame building blocks
- ``plans``     the named jobs, each taking ``(spark, data_dir)``
- ``streaming`` incremental versions of the attempt, response and grading jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
