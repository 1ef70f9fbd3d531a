"""Daily sale deliveries: incremental loading and streaming aggregates.

``deliveries``  -- batch loader that adds deliveries to the clean sale table,
                   replacing redelivered batches and skipping loaded ones.
``streams``     -- Structured Streaming jobs over a landing folder where each
                   delivery arrives as Parquet files: an append-only clean
                   table and running monthly, hourly and per-merchant totals.
"""
