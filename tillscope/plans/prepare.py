"""Cleaning: raw merchants and sales to the clean layer.

The clean sale table keeps one row per raw row (exact repeats are real
repeats and stay); the clean merchant table keeps one row per normalised
merchant key. Both are plain projections or one aggregate, so the sale table
is cleaned without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillscope.functions.text import clean_text, id_text
from tillscope.functions.time import parse_timestamp_text
from tillscope.operators.cleaning import dedup_by_key, dedup_rows
from tillscope.session import settings
from tillscope.sources import versioned
from tillscope.sources.tables import read_merchants, read_transactions


def purchase_time(df: DataFrame, column: str = "purchase_date") -> Column:
    """``column`` as a zone-less timestamp, whatever its stored type."""
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, T.TimestampNTZType):
        return c
    if isinstance(dtype, (T.TimestampType, T.DateType)):
        return c.cast("timestamp_ntz")
    return parse_timestamp_text(c.cast("string"))


# How each column of merchants, sales and merchant changes is cleaned.
CLEANING_RULES = {"merchant_id": clean_text, "merchant_name": clean_text,
                  "category": clean_text, "city_id": id_text}


def apply_cleaning_rules(raw: DataFrame) -> DataFrame:
    """``raw`` with every column that has a cleaning rule cleaned in place."""
    return raw.withColumns({c: rule(c) for c, rule in CLEANING_RULES.items() if c in raw.columns})


def clean_transactions(raw: DataFrame, drop_duplicate_rows: bool = False) -> DataFrame:
    """Clean sales: one row per raw row, columns in place.

    ``merchant_id`` and ``category`` lose spaces at both ends and are
    lower-cased; ``city_id`` becomes decimal text; ``purchase_date`` becomes
    a zone-less timestamp, null when unreadable. Every other column, such as
    ``batch_id`` of a delivery, passes through unchanged. Exact repeats are
    real repeated sales and stay, unless ``drop_duplicate_rows`` asks for
    the stricter cleaning (see :func:`tillscope.operators.cleaning.dedup_rows`).
    """
    clean = apply_cleaning_rules(raw).withColumn("purchase_date", purchase_time(raw))
    return dedup_rows(clean) if drop_duplicate_rows else clean


def clean_merchants(raw: DataFrame) -> DataFrame:
    """One row per normalised merchant key (null keys form one row).

    For a key with several rows, the survivor is the first by the other
    columns in table order, ascending, nulls last; see
    :func:`tillscope.operators.cleaning.dedup_by_key`.
    """
    return dedup_by_key(apply_cleaning_rules(raw), ["merchant_id"])


def merchant_names(merchants: DataFrame) -> DataFrame:
    """The (key, name) dimension used to label sales; null keys match
    nothing and are left out."""
    return merchants.select("merchant_id", "merchant_name").where(F.col("merchant_id").isNotNull())


def prepare_merchants(spark: SparkSession, raw_path: str, clean_path: str) -> DataFrame:
    """Read the raw merchant file with its declared schema, clean it and
    make it the current version of the merchant table at ``clean_path``
    (:mod:`tillscope.sources.versioned`). Returns the written table."""
    versioned.commit_version(spark, clean_path, clean_merchants(read_merchants(spark, raw_path)))
    return versioned.read_current(spark, clean_path)


def start_sale_table(spark: SparkSession, table: str, clean_history: DataFrame) -> None:
    """Make the clean history the current version of the sale table.

    The table is partitioned by delivered batch; history has none, so each task
    writes one file at a time and need not sort its rows by batch first. An earlier
    table, its deliveries included, stays current until the new one is complete.
    """
    rows = clean_history.withColumns({
        "batch_id": F.lit(None).cast("string"),
        "ingested_at": F.lit(None).cast("timestamp_ntz")})
    with settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "1"}):
        versioned.commit_version(spark, table, rows, ["batch_id"])


def prepare_transactions(spark: SparkSession, raw_path: str, clean_path: str) -> DataFrame:
    """Read the raw sale file with its declared schema, clean it and start the
    sale table at ``clean_path`` with it. Returns the written sales."""
    sales = clean_transactions(read_transactions(spark, raw_path))
    start_sale_table(spark, clean_path, sales)
    return versioned.read_current(spark, clean_path).select(*sales.columns)


QUARANTINE_REASONS = ("no_merchant", "bad_date", "no_amount")


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Sales that reports cannot attribute, one row per (sale, reason).

    Reasons: ``no_merchant`` (cleaned key null or empty), ``bad_date``
    (purchase time null or unreadable) and ``no_amount`` (amount null). A
    sale with two faults gives two rows; sound sales give none. Negative
    amounts, unknown merchants and odd instalment counts are valid.
    """
    clean = clean_transactions(
        raw.withColumn("_raw_date", F.col("purchase_date").cast("string")))
    checks = F.array(
        F.when(F.col("merchant_id").isNull() | (F.col("merchant_id") == ""), F.lit("no_merchant")),
        F.when(F.col("purchase_date").isNull(), F.lit("bad_date")),
        F.when(F.col("purchase_amount").isNull(), F.lit("no_amount")))
    return clean.select("card_id", "merchant_id", "city_id",
                        F.col("_raw_date").alias("purchase_date"), "purchase_amount",
                        F.explode(F.array_compact(checks)).alias("reason"))


def quarantine_counts(quarantined: DataFrame) -> DataFrame:
    """Quarantined rows per reason."""
    return quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("num_rows"))


def merchant_key_conflicts(raw: DataFrame) -> DataFrame:
    """Merchant keys whose cleaned rows disagree.

    Rows are compared after cleaning (null equals null, NaN equals NaN).
    Distinct rows are found with one grouping on every column, which
    collapses repeats map-side, then counted per key.
    """
    rows = apply_cleaning_rules(raw)
    distinct = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct.groupBy("merchant_id").agg(
        F.sum("_n").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("merchant_name").alias("distinct_names"))
    return per_key.where(F.col("distinct_rows") >= 2)


def conflicting_merchant_rows(raw: DataFrame, conflicts: DataFrame) -> DataFrame:
    """The raw rows of conflicting keys, unchanged, with the cleaned key."""
    keyed = raw.withColumn("clean_merchant_id", clean_text("merchant_id"))
    keys = conflicts.select(F.col("merchant_id").alias("_key"))
    return keyed.join(keys, keyed["clean_merchant_id"].eqNullSafe(keys["_key"]), "left_semi")
