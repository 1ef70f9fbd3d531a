"""Approximate answers for very large fact tables.

Each uses a mergeable summary: tasks build partial summaries of their rows,
the shuffle carries summaries instead of rows, and the final merge works on
summaries whose size does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.labels import category_label, merchant_label
from tillscope.operators.quantiles import approx_quantiles
from tillscope.plans.prepare import merchant_names

AMOUNT = "purchase_amount"


def approx_distinct_cards_by_merchant(sales: DataFrame, merchants: DataFrame,
                                      lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct paying cards per merchant label.

    An HLL sketch of card ids is built per merchant key, keys are labelled,
    and the sketches of a label are unioned: distinct counts cannot be
    summed across keys, but sketches can be merged. ``lg_config_k`` = 12
    gives about 1.6% relative standard error; small counts are kept exactly
    by the sketch's sparse modes.
    """
    per_key = sales.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("_n"), F.hll_sketch_agg("card_id", lg_config_k).alias("_sk"))
    labelled = per_key.join(merchant_names(merchants), "merchant_id", "left").withColumn(
        "merchant", merchant_label())
    merged = labelled.groupBy("merchant").agg(F.sum("_n").alias("num_sales"),
                                              F.hll_union_agg("_sk").alias("_sk"))
    return merged.select("merchant", "num_sales",
                         F.hll_sketch_estimate("_sk").cast("bigint").alias("est_cards"))


def approx_amount_quantiles_by_category(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per category.

    See :func:`tillscope.operators.quantiles.approx_quantiles`: amounts
    that occur in the category, within 1% of its count in rank, from
    mergeable summaries; categories under 100 sales are exact.
    """
    present = sales.where(F.col(AMOUNT).isNotNull()).withColumn("category", category_label())
    q = approx_quantiles(present, ["category"], AMOUNT, [0.5, 0.9, 0.99], accuracy)
    return q.select("category", F.col("count").alias("num_sales"), F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_top_merchants_by_count(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Merchant keys (null one key) holding at least ``min_share`` of sales.

    Counts are combined map-side, so the shuffle carries one partial count
    per key and task; the total comes from a scalar subquery over the same
    scan. The counts returned are exact, which is within any error bound.
    """
    counts = sales.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("est_sales"))
    total = sales.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_sales") >= F.lit(min_share) * total)
