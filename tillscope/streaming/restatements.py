"""How reported months move as deliveries arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.time import month_start
from tillscope.operators.aggregate import AMOUNT


def _monthly(sales: DataFrame, *keys: str) -> DataFrame:
    return sales.groupBy(*keys, month_start("purchase_date").alias("month_start")).agg(
        F.count("*").alias("n"), F.coalesce(F.sum(AMOUNT), F.lit(0)).alias("amount"))


def monthly_sales_restatements(history: DataFrame, delivered: DataFrame) -> DataFrame:
    """Every change of a month's sales, from the history through each delivery.

    Both tables are clean sales. A delivery adds its months' totals when it
    arrives and takes away those of the earlier delivery of its batch that it
    replaces, so only totals per delivery and month are compared. ``known_at`` is
    null for the history alone; undated sales form one month. Arrivals that leave
    a month as it was give no row.
    """
    by_time = Window.partitionBy("batch_id").orderBy("ingested_at")
    deliveries = delivered.select("batch_id", "ingested_at").distinct().withColumn(
        "replaced_at", F.lead("ingested_at").over(by_time))
    signs = F.array_compact(F.array(
        F.struct(F.col("ingested_at").alias("known_at"), F.lit(1).alias("sign")),
        F.when(F.col("replaced_at").isNotNull(),
               F.struct(F.col("replaced_at").alias("known_at"), F.lit(-1).alias("sign")))))
    arrived = (_monthly(delivered, "batch_id", "ingested_at")
               .join(deliveries, ["batch_id", "ingested_at"])
               .select("month_start", "n", "amount", F.inline(signs)))
    changes = (arrived.groupBy("month_start", "known_at")
               .agg(F.sum(F.col("n") * F.col("sign")).alias("sales_change"),
                    F.sum(F.col("amount") * F.col("sign")).alias("amount_change"))
               .where("sales_change <> 0 or amount_change <> 0"))
    first = _monthly(history).select("month_start", F.lit(None).cast("timestamp_ntz").alias("known_at"),
                                     F.col("n").alias("sales_change"),
                                     F.col("amount").alias("amount_change"))
    upto = (Window.partitionBy("month_start").orderBy(F.col("known_at").asc_nulls_first())
            .rowsBetween(Window.unboundedPreceding, 0))
    money = "decimal(22,2)"
    return first.unionByName(changes).select(
        "month_start", "known_at", F.sum("sales_change").over(upto).alias("num_sales"),
        F.sum("amount_change").over(upto).cast(money).alias("total_sales"), "sales_change",
        F.col("amount_change").cast(money).alias("amount_change"))
