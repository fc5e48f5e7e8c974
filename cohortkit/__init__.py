"""cohortkit: batch and streaming jobs over delivered text lines, written as Spark DataFrame plans.

The library scores students, averages scores per team of five ids, joins person lines to
address lines, and clusters point files with Lloyd's k-means. Every job reads raw line
tables (one row per delivered text line), parses them with built-in Spark SQL expressions,
and lets Catalyst plan the work.

Layout:

* ``functions`` - column expressions: tokenising, number validation, team keys, vectors.
* ``sources``   - line tables, delimited text sources and sinks, scratch storage.
* ``operators`` - table-level operators: parsing, de-duplication, scoring, joins, k-means.
* ``plans``     - the named jobs, each ``job(spark, data_dir, ...) -> DataFrame``.
* ``streaming`` - Structured Streaming versions of the jobs that run on arriving lines.
"""

__version__ = "0.1.0"
