"""Global order and one row per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.session import saved


def range_bucket(ids: DataFrame, column: str, buckets: int) -> Column:
    """An expression that deals ``column`` to consecutive ranges of similar row count.

    ``ids`` holds the column with all its rows; only the ``buckets`` - 1 bounds
    reach the driver. Ranges are numbered from 0 in ascending order; equal
    values share one and null belongs to the first. The bounds are looked up in
    two steps, so the work per row grows with the square root of their number.
    """
    shares = [i / buckets for i in range(1, buckets)]
    found = ids.agg(F.percentile_approx(column, shares, 10 * buckets).alias("b")).first()["b"]
    bounds = sorted(set(found or []))
    if not bounds:
        return F.lit(0)
    step = max(int(len(bounds) ** 0.5), 1)
    blocks = [bounds[i:i + step] for i in range(0, len(bounds), step)]
    value = F.col(column)
    block = F.size(F.filter(F.array(*[F.lit(b[0]) for b in blocks]), lambda b: b < value))
    inner = F.element_at(F.array(*[F.array(*[F.lit(x) for x in b]) for b in blocks]),
                         F.greatest(block, F.lit(1)))
    place = (F.greatest(block - 1, F.lit(0)) * step
             + F.size(F.filter(inner, lambda b: b < value)))
    return F.when(value.isNull(), 0).otherwise(place)


def keep_one_per_group(docs: DataFrame, groups: DataFrame, id_col: str) -> DataFrame:
    """The row of ``docs`` that represents each group, with all its columns.

    ``groups`` has (id_col, component_id) for every row; the row whose id is
    the component's stays. Of rows that repeat an id one stays. Rows without an
    id cannot be told apart and all stay. Only ids are compared; the texts of
    documents whose id is unique are not shuffled.
    """
    ids = groups.groupBy(F.col(id_col).alias("_id")).agg(
        F.count("*").alias("_n"), F.min("component_id").alias("_root")).where("_id is not null")
    marked = saved(ids.where("_n > 1 or _id <> _root"), "removed")
    same = docs[id_col] == marked["_id"]
    single = docs.join(marked.select("_id"), same, "left_anti")
    repeated = (docs.join(marked.where("_id = _root").select("_id"), same, "left_semi")
                .dropDuplicates([id_col]))
    return single.unionByName(repeated)
