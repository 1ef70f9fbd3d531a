"""tillscope: merchant-transaction analytics on Spark.

The package turns raw merchant and sale tables into a clean Parquet layer and
business reports (top merchants, cities, categories, times of day, monthly
sales, instalment profitability), profiles raw tables, keeps merchant
reference data up to date from a change log and follows daily sale deliveries
with Structured Streaming.

Layout:

* ``functions``  -- column expressions (text cleaning, date parsing, labels).
* ``operators``  -- reusable ``DataFrame -> DataFrame`` building blocks.
* ``sources``    -- declared schemas, readers and writers.
* ``plans``      -- the cleaning jobs, reports, profiles and merchant upkeep.
* ``streaming``  -- incremental loading and streaming aggregates.
* ``jobs``       -- one ``(spark, data_dir)`` entry point per job, reading the
  raw tables from a folder of Parquet files.
"""

__version__ = "0.1.0"
