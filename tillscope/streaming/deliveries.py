"""Loading daily deliveries into the clean sale table.

A delivery is identified by (batch_id, ingested_at). A batch delivered again
later replaces its earlier delivery. The clean table, started by
:func:`tillscope.plans.prepare.start_sale_table`, is Parquet partitioned
by ``batch_id`` (historical rows sit in the null-batch partition), so
replacing a batch is a dynamic overwrite of its one partition, and a
``_loaded`` ledger records every applied delivery. Loading deliveries one by
one in any order, loading one twice, or rerunning after a stop converges to
the same rows: a delivery is applied only when it is newer than what the
ledger holds for its batch, and re-applying it rewrites the same partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tillscope.plans.prepare import clean_transactions
from tillscope.session import saved
from tillscope.sources import versioned
from tillscope.sources.tables import NEW_TRANSACTIONS_SCHEMA

LEDGER = "_loaded"


def clean_sale_columns() -> list[str]:
    return [f.name for f in NEW_TRANSACTIONS_SCHEMA.fields]


def latest_deliveries(rows: DataFrame) -> DataFrame:
    """Rows of each batch's latest delivery only (repeats within it kept).

    The latest arrival per batch is a small aggregate (one row per batch)
    saved, so that Spark knows it is small enough to broadcast. A null batch
    or arrival time is a value like any other.
    """
    latest = saved(rows.groupBy(F.col("batch_id").alias("_batch"))
                   .agg(F.max("ingested_at").alias("_arrival")), "latest-deliveries")
    return rows.join(latest, F.col("batch_id").eqNullSafe(F.col("_batch"))
                     & F.col("ingested_at").eqNullSafe(F.col("_arrival")), "left_semi")


def loaded_deliveries(spark: SparkSession, table: str) -> DataFrame:
    """(batch_id, ingested_at) of every delivery applied to ``table``."""
    try:
        return spark.read.parquet(f"{versioned.current_path(spark, table)}/{LEDGER}")
    except AnalysisException:
        return spark.createDataFrame([], "batch_id string, ingested_at timestamp_ntz")


def read_sale_table(spark: SparkSession, table: str) -> DataFrame:
    """The clean sale table with its columns in their declared order."""
    schema = NEW_TRANSACTIONS_SCHEMA
    clean_types = {"city_id": "string", "purchase_date": "timestamp_ntz"}
    ddl = ", ".join(f"{f.name} {clean_types.get(f.name, f.dataType.simpleString())}"
                    for f in schema.fields)
    return (spark.read.schema(ddl).parquet(versioned.current_path(spark, table))
            .select(*clean_sale_columns()))


def load_deliveries(spark: SparkSession, table: str, raw_rows: DataFrame) -> DataFrame:
    """Add the deliveries in ``raw_rows`` (raw new sale rows) to ``table``.

    Per batch only the latest delivery of the input is considered, and only
    when it is newer than the delivery already loaded for that batch. Those
    rows are cleaned, gathered by batch into tasks of bounded size, so that
    none sorts a whole input split, and written over their batch partition;
    then the ledger records them. Returns the deliveries applied. A row without a
    batch or an arrival time cannot be placed and fails the load.
    """
    raw_rows = raw_rows.withColumns({
        c: F.coalesce(c, F.raise_error(F.lit(f"a delivered sale has no {c}")))
        for c in ("batch_id", "ingested_at")})
    ledger = loaded_deliveries(spark, table)
    loaded = ledger.groupBy("batch_id").agg(F.max("ingested_at").alias("_loaded_at"))
    incoming = raw_rows.groupBy("batch_id").agg(F.max("ingested_at").alias("ingested_at"))
    to_apply = saved(
        incoming.join(loaded, "batch_id", "left")
        .where(F.col("_loaded_at").isNull() | (F.col("ingested_at") > F.col("_loaded_at")))
        .select("batch_id", "ingested_at"), "new-deliveries")
    if to_apply.isEmpty():
        return to_apply
    folder = versioned.current_path(spark, table)
    rows = clean_transactions(raw_rows.join(to_apply, ["batch_id", "ingested_at"], "left_semi"))
    (rows.select(*clean_sale_columns()).hint("rebalance", "batch_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(folder))
    to_apply.write.mode("append").parquet(f"{folder}/{LEDGER}")
    return to_apply
