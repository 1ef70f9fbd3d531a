"""What a batch that is delivered again changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.operators.aggregate import AMOUNT
from tillscope.session import saved
from tillscope.sources.tables import TRANSACTIONS_SCHEMA

DELIVERY = ["batch_id", "ingested_at", "replaced_at"]


def compare_redeliveries(rows: DataFrame) -> DataFrame:
    """How often every sale occurs in a redelivery and in the delivery it replaces.

    ``rows`` are raw delivered sales. A delivery is compared with the latest
    earlier one of its batch. The result has one row per redelivery and distinct
    sale (all sale columns as given, null equal to null) with ``num_before`` and
    ``num_after``. Each delivered row counts once on either side, so two
    deliveries are compared by one aggregate and no join of their sales.
    """
    by_time = Window.partitionBy("batch_id").orderBy("ingested_at")
    deliveries = saved(
        rows.select("batch_id", "ingested_at").distinct()
        .withColumns({"replaced_at": F.lag("ingested_at").over(by_time),
                      "next_at": F.lead("ingested_at").over(by_time)})
        .where("replaced_at is not null or next_at is not null"), "redeliveries")
    as_new = F.when(F.col("replaced_at").isNotNull(), F.struct(
        F.col("ingested_at").alias("at"), F.col("replaced_at").alias("from"), F.lit(1).alias("new")))
    as_old = F.when(F.col("next_at").isNotNull(), F.struct(
        F.col("next_at").alias("at"), F.col("ingested_at").alias("from"), F.lit(0).alias("new")))
    sale = TRANSACTIONS_SCHEMA.names
    sides = (rows.join(deliveries, ["batch_id", "ingested_at"])
             .select("batch_id", *sale, F.inline(F.array_compact(F.array(as_new, as_old)))))
    return (sides.groupBy("batch_id", F.col("at").alias("ingested_at"),
                          F.col("from").alias("replaced_at"), *sale)
            .agg(F.sum(1 - F.col("new")).alias("num_before"), F.sum("new").alias("num_after")))


def redelivery_audit(compared: DataFrame) -> DataFrame:
    """Rows dropped, rows added and the change in amount, per redelivery.

    ``compared`` comes from :func:`compare_redeliveries`. A sale found three
    times before and once after is dropped twice.
    """
    more = F.col("num_after") - F.col("num_before")
    amount = F.coalesce(AMOUNT, F.lit(0))
    return compared.groupBy(*DELIVERY).agg(
        F.sum("num_before").alias("rows_before"), F.sum("num_after").alias("rows_after"),
        F.sum(F.greatest(-more, F.lit(0))).alias("rows_dropped"),
        F.sum(F.greatest(more, F.lit(0))).alias("rows_added"),
        F.sum(amount * more).cast("decimal(22,2)").alias("amount_change"))


def changed_sales(compared: DataFrame) -> DataFrame:
    """The dropped and added sales themselves, marked in ``change``, repeats included."""
    more = F.col("num_after") - F.col("num_before")
    change = F.when(more > 0, F.lit("added")).otherwise(F.lit("dropped"))
    return (compared.where(more != 0)
            .withColumns({"change": change,
                          "_copy": F.explode(F.sequence(F.lit(1).cast("long"), F.abs(more)))})
            .drop("_copy", "num_before", "num_after"))
