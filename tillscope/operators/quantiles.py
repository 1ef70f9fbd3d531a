"""Exact quantiles without gathering a column in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.session import checkpointed


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str,
                    probs: Sequence[float]) -> DataFrame:
    """Quantiles with linear interpolation, per group.

    For n present values of a group and probability p, the quantile sits at
    0-based position ``p * (n - 1)`` of the ascending values and is
    interpolated between the two neighbouring order statistics.

    Equal values are counted first and the distinct ones sorted over all tasks,
    which cuts a large group into chunks. The sizes of the chunks tell which of
    them hold the wanted positions; only those are counted through. Returns
    ``groups``, ``p`` and ``quantile`` (double); a group without values yields
    no rows.
    """
    groups = list(groups)
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*groups, F.col(value).cast("double").alias("_v"))
              .agg(F.count(F.lit(1)).alias("_n")))
    ordered = checkpointed(counts.orderBy(*groups, "_v")
                           .withColumn("_chunk", F.spark_partition_id()))

    group, chunk = Window.partitionBy(*groups), Window.partitionBy(*groups, "_chunk")
    earlier = group.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    position = F.col("p") * (F.col("_total") - 1)
    wanted = (ordered.groupBy(*groups, "_chunk").agg(F.sum("_n").alias("_size"))
              .withColumns({"_before": F.coalesce(F.sum("_size").over(earlier), F.lit(0)),
                            "_total": F.sum("_size").over(group)})
              .withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
              .withColumn("_position", position)
              .withColumn("_rank", F.explode(F.array_distinct(
                  F.array(F.floor("_position"), F.ceil("_position")))))
              .where((F.col("_before") <= F.col("_rank"))
                     & (F.col("_rank") < F.col("_before") + F.col("_size")))
              .drop("_size", "_total"))

    counted = (ordered.join(wanted.select(*groups, "_chunk").distinct(), [*groups, "_chunk"])
               .withColumn("_upto", F.sum("_n").over(chunk.orderBy("_v"))))
    last = F.col("_before") + F.col("_upto")
    found = counted.join(wanted, [*groups, "_chunk"]).where(
        (F.col("_rank") < last) & (F.col("_rank") >= last - F.col("_n")))
    low, share = F.min("_v"), F.first("_position") - F.floor(F.first("_position"))
    return found.groupBy(*groups, "p").agg(
        F.when(share == 0, low).otherwise(low + share * (F.max("_v") - low)).alias("quantile"))


# Summary points per group, evenly spaced between 0 and 1.
_POINTS = 200


def approx_quantiles(df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group that are always values of the group.

    Returns ``groups``, ``count`` and ``q`` (an array, one entry per
    probability). One pass summarises every group at 199 evenly spaced points;
    for n values and probability p the answer is the point nearest the middle
    of rank ``round(p * n)``. In a group of fewer than about 100 values that is
    the value at this rank; in a larger one its rank is within 1% of n. Only
    summaries are shuffled, whatever the size of a group.
    """
    groups, probs = list(groups), [float(p) for p in probs]
    summary = df.where(F.col(value).isNotNull()).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("count"),
        F.percentile_approx(value, [i / _POINTS for i in range(1, _POINTS)], accuracy).alias("_q"))
    n = F.col("count")

    def nearest(p: float) -> Column:
        rank = F.least(F.greatest(F.floor(F.lit(p) * n + 0.5), F.lit(1)), n)
        point = F.round((rank - 0.5) * _POINTS / n).cast("int")
        return F.element_at("_q", F.least(F.greatest(point, F.lit(1)), F.lit(_POINTS - 1)))

    return summary.select(*groups, "count", F.array(*[nearest(p) for p in probs]).alias("q"))
