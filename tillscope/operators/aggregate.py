"""Sales aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AMOUNT = "purchase_amount"


def sales_totals(df: DataFrame, keys: Sequence[str | Column], amount: str = AMOUNT,
                 total: str = "total_sales", count: str = "num_sales") -> DataFrame:
    """Sum of non-null amounts (null when none) and row count per key.

    Rows with a null amount are counted but not summed. Decimal amounts are
    summed exactly. Spark splits the aggregate into a map-side partial and a
    final step, so only one row per key and task is shuffled.
    """
    return df.groupBy(*keys).agg(F.sum(amount).alias(total),
                                 F.count(F.lit(1)).alias(count))
