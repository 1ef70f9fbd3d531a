"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.001
SALTS = 64


def hot_keys(df: DataFrame, keys: Sequence[str], share: float = HOT_SHARE) -> DataFrame:
    """Key combinations holding at least ``share`` of the rows of ``df``.

    At most ``1 / share`` rows by construction, which is what makes the
    result safe to broadcast. Null keys count as a key of their own. Only the
    key columns are read, and counts combine map-side.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("_n") >= F.lit(share) * total).select(*keys)


def _is_hot(df: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b,
                  [df[k].eqNullSafe(F.col(f"_hot_{i}")) for i, k in enumerate(keys)])


def skew_safe_left_join(fact: DataFrame, dim: DataFrame, keys: Sequence[str],
                        condition=None, share: float = HOT_SHARE,
                        salts: int = SALTS, counted: DataFrame | None = None) -> DataFrame:
    """Left join of a large ``fact`` table to a ``dim`` table with few rows
    per key, splitting hot keys over ``salts`` tasks.

    Hot keys (:func:`hot_keys`, at most ``1 / share`` of them) are broadcast
    and marked on both sides: a hot key's fact rows get a salt from a hash of
    the whole row (repeatable when a task is retried), and its dim rows are
    repeated once per salt. The join then runs on (keys, salt), so one key
    holding a third of all rows is spread over ``salts`` tasks, while other
    keys keep salt 0 and join as usual. Null keys never match, as in any
    equi-join, and are spread the same way when numerous. ``condition`` is an
    optional extra predicate over the fact columns (prefix ``f.``) and dim
    columns (prefix ``d.``). ``counted`` is a table with the same keys as
    ``fact`` that is cheaper to count, if there is one. Returns the fact columns followed by the dim's
    non-key columns.
    """
    keys = list(keys)
    hot = F.broadcast(hot_keys(fact if counted is None else counted, keys, share).select(
        *[F.col(k).alias(f"_hot_{i}") for i, k in enumerate(keys)], F.lit(True).alias("_hot")))
    fact_cols = fact.columns
    salted_fact = (fact.join(hot, _is_hot(fact, keys), "left")
                   .select(*[fact[c] for c in fact_cols], F.col("_hot"))
                   .withColumn("_salt", F.when(F.col("_hot"), F.pmod(
                       F.xxhash64(*[F.col(c) for c in fact_cols]), F.lit(salts))).otherwise(0))
                   .drop("_hot"))
    dim_cols = dim.columns
    salted_dim = (dim.join(hot, _is_hot(dim, keys), "left")
                  .select(*[dim[c] for c in dim_cols], F.explode(
                      F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
                      .otherwise(F.array(F.lit(0)))).alias("_salt")))
    f, d = salted_fact.alias("f"), salted_dim.alias("d")
    on = reduce(lambda a, b: a & b, [F.col(f"f.{k}") == F.col(f"d.{k}") for k in keys]
                + [F.col("f._salt") == F.col("d._salt")])
    if condition is not None:
        on = on & condition
    joined = f.join(d, on, "left")
    extra = [c for c in dim_cols if c not in keys]
    return joined.select(*[F.col(f"f.{c}") for c in fact_cols],
                         *[F.col(f"d.{c}").alias(c) for c in extra])
