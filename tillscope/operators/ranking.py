"""Top-k and ranking operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.session import checkpointed


def top_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows by ``order``.

    ``orderBy`` followed by ``limit`` plans as ``TakeOrderedAndProject``:
    every task keeps its own best ``n`` rows and only those are merged.
    """
    return df.orderBy(*order).limit(n)


def top_n_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group by ``order``.

    ``row_number() <= n`` on a literal ``n`` lets Spark insert a partial
    per-group limit before the shuffle, so a group sends at most ``n`` rows
    per map task. ``order`` must be total within a group for a repeatable
    answer; add tie-breakers.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    name = rank_col or "_rank"
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return ranked if rank_col else ranked.drop(name)


def rank_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                       rank_col: str = "rank") -> DataFrame:
    """Position 1, 2, ... of every row within its group by ``order``.

    A window partitioned by the group would sort a whole group in one task,
    and one group may hold a large share of all rows. Instead the rows are
    sorted globally by (group, order): range partitioning splits a large group
    over many tasks. Each row's rank is its offset within its task plus the
    number of rows of the same group in earlier tasks, taken from a small
    table of per-task counts. ``order`` must be total within a group.
    The sorted table is checkpointed so both uses see the same partitioning.
    """
    group_cols = [F.col(g) for g in groups]
    sorted_df = checkpointed(df.orderBy(*[c.asc() for c in group_cols], *order)
                             .withColumn("_pos", F.monotonically_increasing_id())
                             .withColumn("_part", F.spark_partition_id()))
    renamed = {g: f"_g{i}" for i, g in enumerate(groups)}
    per_task = (sorted_df.groupBy(F.col("_part").alias("_o_part"),
                                  *[F.col(g).alias(a) for g, a in renamed.items()])
                .agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")))
    earlier = (Window.partitionBy(*renamed.values()).orderBy("_o_part")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_task.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    key = [F.col("_part") == F.col("_o_part")] + [
        F.col(g).eqNullSafe(F.col(a)) for g, a in renamed.items()]
    joined = sorted_df.join(offsets, key, "inner")
    return joined.select(
        *df.columns,
        (F.col("_pos") - F.col("_first") + F.col("_before") + 1).cast("int").alias(rank_col))
