"""granary: tabular analytics jobs on Spark.

The library ingests, profiles, cleans and normalises tables, joins them into
reports and dashboard metrics, summarises distributions, runs statistical
tests, PCA and linear regression, and trains ridge models that score records
in batch or with Structured Streaming.  Every row-level step is a Spark
DataFrame expression; only results whose size does not grow with the data
(a k-by-k matrix, a vocabulary, one row of statistics) reach the driver.

Layout:

* ``granary.functions``  - column expressions (clock times, dates, text).
* ``granary.sources``    - table scans, sinks, model and vocabulary storage.
* ``granary.operators``  - DataFrame -> DataFrame building blocks.
* ``granary.plans``      - the jobs: each takes ``(spark, data_dir)`` and
  returns a DataFrame.
* ``granary.streaming``  - Structured Streaming jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
