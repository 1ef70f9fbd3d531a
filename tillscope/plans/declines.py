"""What declined sales cost their merchants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.operators.aggregate import AMOUNT


def declined_sale_outcomes(sales: DataFrame, hours: int = 24) -> DataFrame:
    """Per merchant: declined sales that were retried, taken elsewhere or lost.

    The approved sales of the same card within ``hours`` of a declined one decide:
    one at the same merchant makes it 'retried', else one of the same category
    'switched', else it is 'lost'. The next approved sale at the merchant and the
    next one of the category are each found by one ordered pass over the card's
    sales there, so declined and approved sales are never paired. Sales that are
    not above 0 or lack a merchant or date are left out.
    """
    found = sales.where((F.col(AMOUNT) > 0) & F.col("merchant_id").isNotNull()
                        & F.col("purchase_date").isNotNull()).select(
        "card_id", "merchant_id", "category", "purchase_date", AMOUNT, "authorized_flag")
    approved = F.when(F.col("authorized_flag") == "Y", F.col("purchase_date"))

    def soon(*keys: str):
        later = (Window.partitionBy("card_id", *keys).orderBy(F.desc("purchase_date"))
                 .rangeBetween(Window.unboundedPreceding, Window.currentRow))
        limit = F.col("purchase_date") + F.make_dt_interval(hours=F.lit(hours))
        return F.coalesce(F.min(approved).over(later) <= limit, F.lit(False))

    judged = (found.withColumn("retried", soon("merchant_id"))
              .withColumn("switched", ~F.col("retried") & F.col("category").isNotNull()
                          & soon("category"))
              .where("authorized_flag = 'N'")
              .withColumn("lost", ~F.col("retried") & ~F.col("switched")))

    def amount(outcome: str):
        total = F.sum(F.when(F.col(outcome), F.col(AMOUNT)).otherwise(0))
        return total.cast("decimal(22,2)").alias(f"{outcome}_amount")

    return judged.groupBy("merchant_id").agg(
        F.count("*").alias("num_declined"),
        *[F.count_if(outcome).alias(f"num_{outcome}") for outcome in ("retried", "switched", "lost")],
        F.sum(AMOUNT).cast("decimal(22,2)").alias("declined_amount"),
        amount("switched"), amount("lost"))
