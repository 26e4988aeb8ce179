"""starloom: purchase, review and review-log analytics on Apache Spark.

The library loads an online shop's purchase lines, free-text movie reviews,
XML review logs and a monthly music chart, validates them against declared
schemas, flags positive reviews, flattens the log metadata and builds a star
schema (date, device, location, OS and browser dimensions around a fact of
spend and review measures).  Every step is a Spark DataFrame job: the plans
are declared with the DataFrame API so Catalyst can prune, push down and
pick join strategies, and adaptive execution re-plans at run time.

Package layout:

* ``functions``  column expressions (tokenising, dates, money, XML records)
* ``operators``  DataFrame-to-DataFrame building blocks (validation,
  dimensions, the fact, size-checked joins, approximate summaries)
* ``sources``    readers for Parquet, CSV, bulk-load text, XML and JDBC
* ``sinks``      writers and table-loading modes
* ``plans``      the named analytic and loading jobs
* ``streaming``  file-stream ingestion with checkpoints
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
