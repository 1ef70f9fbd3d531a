"""Merchant reference data: change log, upserts, history and as-of labels.

The change log (``merchant_updates``) lists inserts, updates and deletes per
merchant key with a sequence number; a later change has a larger number.
Keys, names and categories are cleaned like the merchant table, and repeated
deliveries of one change (same sequence number) count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.time import month_start
from tillscope.operators.joins import skew_safe_left_join
from tillscope.operators.ranking import rank_within_groups
from tillscope.plans.prepare import apply_cleaning_rules

CHANGED = ("merchant_name", "category", "city_id", "state_id")


def clean_changes(updates: DataFrame) -> DataFrame:
    """The change log cleaned like the merchant table, each change once."""
    return apply_cleaning_rules(updates).dropDuplicates(["change_seq"])


def _is_delete(op: Column) -> Column:
    return F.coalesce(F.lower(F.trim(op)) == "delete", F.lit(False))


def upsert_merchants(merchants: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the latest change of every key to the clean merchant table.

    Only each key's change with the largest sequence number counts (the
    ``max`` of a struct led by the sequence number, an aggregate reduced
    map-side). A delete removes the key; otherwise the key's name, category,
    city and state are the change's values and its other columns come from
    the existing row (null for a new key). Keys without changes keep their
    row. Applying the same log twice gives the same table.
    """
    latest = changes.groupBy("merchant_id").agg(
        F.max(F.struct("change_seq", "op", *CHANGED)).alias("_c"))
    m, c = merchants.alias("m"), latest.alias("c")
    joined = m.join(c, F.col("m.merchant_id").eqNullSafe(F.col("c.merchant_id")), "full")
    changed = F.col("c._c").isNotNull()
    out = joined.where(~(changed & _is_delete(F.col("c._c.op"))))

    def pick(name: str) -> Column:
        if name == "merchant_id":
            return F.coalesce(F.col("m.merchant_id"), F.col("c.merchant_id")).alias(name)
        if name in CHANGED:
            return F.when(changed, F.col(f"c._c.{name}")).otherwise(F.col(f"m.{name}")).alias(name)
        return F.col(f"m.{name}").alias(name)

    return out.select(*[pick(n) for n in merchants.columns])


def merchant_history(merchants: DataFrame, changes: DataFrame) -> DataFrame:
    """Versioned history of each key's name, category and location.

    Version 0 is the key's row of the clean merchant table, if any; then one
    version per change in sequence order. ``valid_to`` is the next version's
    ``valid_from``; ``is_current`` marks the last version unless it is a
    delete. Versions are numbered with a distributed rank and linked to
    their successor by an equi-join on (key, version + 1), so no key's
    changes are gathered in one task.
    """
    base = merchants.select(
        "merchant_id", F.lit(0).alias("version"), F.lit(None).cast("bigint").alias("change_seq"),
        F.lit(None).cast("string").alias("op"), *CHANGED,
        F.lit(None).cast("timestamp_ntz").alias("valid_from"))
    numbered = rank_within_groups(
        changes.select("merchant_id", "change_seq", "op", *CHANGED,
                       F.col("updated_at").alias("valid_from")),
        ["merchant_id"], [F.col("change_seq").asc()], rank_col="version")
    versions = base.unionByName(numbered.select(*base.columns))
    nxt = versions.select(F.col("merchant_id").alias("_k"),
                          (F.col("version") - 1).alias("_v"),
                          F.col("valid_from").alias("valid_to"))
    linked = versions.join(nxt, F.col("merchant_id").eqNullSafe(F.col("_k"))
                           & (F.col("version") == F.col("_v")), "left")
    is_last = F.col("_v").isNull()
    return linked.select(
        "merchant_id", F.col("version").cast("int"), "change_seq", "op", *CHANGED,
        "valid_from", "valid_to", (is_last & ~_is_delete(F.col("op"))).alias("is_current"))


def change_intervals(changes: DataFrame) -> DataFrame:
    """Each change's validity ``[valid_from, valid_to)`` by time of change.

    Changes of a key are ordered by (updated_at, change_seq); a change is
    valid until the next one, so of two changes at the same instant the
    larger sequence number wins. The last change stays valid (null end).
    """
    ordered = rank_within_groups(
        changes.select("merchant_id", "change_seq", "op", "merchant_name", "updated_at"),
        ["merchant_id"], [F.col("updated_at").asc_nulls_last(), F.col("change_seq").asc()],
        rank_col="_r")
    nxt = ordered.select(F.col("merchant_id").alias("_k"), (F.col("_r") - 1).alias("_rr"),
                         F.col("updated_at").alias("valid_to"))
    return (ordered.join(nxt, (F.col("merchant_id") == F.col("_k")) & (F.col("_r") == F.col("_rr")),
                         "left")
            .select("merchant_id", "change_seq", "op", "merchant_name",
                    F.col("updated_at").alias("valid_from"), "valid_to"))


def label_as_of(sales: DataFrame, merchants: DataFrame, changes: DataFrame) -> DataFrame:
    """The merchant name valid at each sale's purchase time.

    The applicable change is the key's latest with ``updated_at`` not after
    the purchase (ties: larger sequence number); without one, or without a
    purchase time, the clean merchant row (version 0) applies. The name is
    null for a delete, a missing version or a null key; ``change_seq`` is
    null for version 0. One row per sale.

    This is an as-of join done as an equi-join: every change interval is
    listed under each calendar month of the sales that it overlaps, sales join on (key, month) and keep the interval holding their
    purchase time. A sale meets only the changes of its own key and month,
    never all changes of a busy key, and a (key, month) holding a large
    share of the sales is spread over many tasks.
    """
    # At most one entry per calendar month.
    months = sales.agg(F.collect_set(month_start("purchase_date"))).scalar()
    intervals = change_intervals(changes).where(
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    first_month, last_month = month_start("valid_from"), month_start("valid_to")
    by_month = intervals.withColumn("_month", F.explode(months)).where(
        (F.col("_month") >= first_month) & (last_month.isNull() | (F.col("_month") <= last_month)))
    s = sales.withColumn("_month", month_start("purchase_date"))
    i = by_month.select("merchant_id", "_month", "valid_from", "valid_to",
                        F.col("change_seq").alias("_seq"), F.col("op").alias("_op"),
                        F.col("merchant_name").alias("_change_name"))
    inside = ((F.col("f.purchase_date") >= F.col("d.valid_from"))
              & (F.col("d.valid_to").isNull() | (F.col("f.purchase_date") < F.col("d.valid_to"))))
    matched = skew_safe_left_join(s, i, ["merchant_id", "_month"], condition=inside)
    names = merchants.select("merchant_id", F.col("merchant_name").alias("_base_name"))
    labelled = skew_safe_left_join(matched, names, ["merchant_id"], counted=sales)
    name = (F.when(F.col("merchant_id").isNull(), F.lit(None))
            .when(F.col("_seq").isNotNull(),
                  F.when(~_is_delete(F.col("_op")), F.col("_change_name")))
            .otherwise(F.col("_base_name")))
    return labelled.select("batch_id", "card_id", "merchant_id", "purchase_date", "purchase_amount",
                           F.col("_seq").alias("change_seq"), name.alias("merchant_name"))
