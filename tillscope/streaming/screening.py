"""Check deliveries against the history before they are loaded."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.session import saved

DELIVERY = ["batch_id", "ingested_at"]
# Columns whose values are compared with the history, and those only checked for nulls.
COMPARED = ("merchant_id", "city_id", "state_id", "category", "installments")
CHECKED = (*COMPARED, "purchase_date", "purchase_amount")


def _value_counts(sales: DataFrame, *keys: str) -> DataFrame:
    """Rows per ``keys``, column and value; dates and amounts only tell whether they are null."""
    values = [F.struct(F.lit(c).alias("column_name"),
                       (F.col(c).cast("string") if c in COMPARED
                        else F.when(F.col(c).isNotNull(), "")).alias("value")) for c in CHECKED]
    return (sales.select(*keys, F.inline(F.array(*values)))
            .groupBy(*keys, "column_name", "value").agg(F.count("*").alias("n")))


def screen_deliveries(history: DataFrame, delivered: DataFrame, tolerance: float = 0.1,
                      ) -> DataFrame:
    """How far each column of each delivery is from the history, and who is held back.

    Both tables are clean sales. ``drift`` is half the sum of the differences of
    all value shares: 0 for the same mix, 1 for nothing in common. A delivery is
    ``held`` if in any column the share of nulls and values new to the history
    exceeds the usual share of nulls by more than ``tolerance``.
    """
    num_sales = history.count()
    usual = saved(_value_counts(history).select(
        "column_name", "value", (F.col("n") / F.lit(max(num_sales, 1))).alias("usual")), "usual-shares")
    sizes = delivered.groupBy(*DELIVERY).agg(F.count("*").alias("size"))
    mixed = (_value_counts(delivered, *DELIVERY).join(sizes, DELIVERY)
             .withColumn("share", F.col("n") / F.col("size")).alias("d"))
    old = usual.alias("h")
    same = reduce(and_, [F.col(f"d.{c}").eqNullSafe(F.col(f"h.{c}")) for c in ("column_name", "value")])
    rows = mixed.join(old, same, "left").select("d.*", "h.usual")

    is_null, known = F.col("value").isNull(), F.coalesce("usual", F.lit(0.0))
    compared = F.col("column_name").isin(*COMPARED)
    # Values that a delivery lacks add their usual share: all of it but what was met.
    total = F.lit(1.0 if num_sales else 0.0)
    columns = rows.groupBy(*DELIVERY, "column_name").agg(
        F.sum(F.when(is_null, F.col("share")).otherwise(0.0)).alias("null_share"),
        F.when(compared, F.sum(F.when(~is_null & F.col("usual").isNull(), F.col("share"))
                               .otherwise(0.0))).alias("unseen_share"),
        F.when(compared, (F.sum(F.abs(F.col("share") - known)) + total - F.sum(known)) / 2)
        .alias("drift"))
    nulls = usual.where("value is null").select("column_name", F.col("usual").alias("usual_null"))
    columns = columns.join(F.broadcast(nulls), "column_name", "left").withColumn(  # a row per column
        "usual_null_share", F.coalesce("usual_null", F.lit(0.0)))
    above = (F.col("null_share") + F.coalesce("unseen_share", F.lit(0.0))
             - F.col("usual_null_share") > tolerance)
    return columns.select(
        *DELIVERY, "column_name", "null_share", "usual_null_share", "unseen_share", "drift",
        F.max(above).over(Window.partitionBy(*DELIVERY)).alias("held"))


def split_deliveries(rows: DataFrame, screened: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows to load, rows of held deliveries)."""
    held = screened.where("held").select(*DELIVERY).distinct()
    return rows.join(held, DELIVERY, "left_anti"), rows.join(held, DELIVERY, "left_semi")
