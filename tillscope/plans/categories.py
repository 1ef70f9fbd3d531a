"""Repair of missing and misspelt sale categories."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillscope.operators.joins import skew_safe_left_join
from tillscope.session import saved

# All characters with the Unicode property White_Space.
WHITE_SPACE = "".join(map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680,
                                *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


@F.pandas_udf(T.StringType())
def plain_form(spellings: pd.Series) -> pd.Series:
    """Lower case, composed accents and no outer white space; null if nothing is left."""
    return spellings.map(lambda s: unicodedata.normalize("NFC", s.lower()).strip(WHITE_SPACE)
                         or None, na_action="ignore")


def repair_categories(sales: DataFrame, merchants: DataFrame) -> DataFrame:
    """``sales`` with one spelling per category and gaps filled from the merchant.

    ``category_source`` tells where each category comes from: 'sale', its own
    plain form; 'merchant_sales', the most frequent one among the merchant's
    sales (ties to the smallest); 'merchant_list', the merchant's declared one;
    'none', still missing. Only distinct spellings are normalised, and only
    sales without a category are joined to their merchant.
    """
    used = sales.select("category").union(merchants.select("category")).where(
        "category is not null").distinct()
    spellings = saved(used.select(F.col("category").alias("spelling"),
                                  plain_form("category").alias("plain")), "spellings")

    def with_plain(df: DataFrame) -> DataFrame:
        return df.join(spellings, df["category"] == spellings["spelling"], "left").drop("spelling")

    counts = with_plain(sales.where("merchant_id is not null").groupBy("merchant_id", "category")
                        .agg(F.count("*").alias("n"))).where("plain is not null")
    frequent = (counts.groupBy("merchant_id", "plain").agg(F.sum("n").alias("n"))
                .groupBy("merchant_id").agg(F.min(F.struct(-F.col("n"), "plain"))["plain"]
                                            .alias("from_sales")))
    listed = with_plain(merchants.where("merchant_id is not null")).select(
        "merchant_id", F.col("plain").alias("from_list"))
    known = saved(frequent.join(listed, "merchant_id", "full")
                  .where("from_sales is not null or from_list is not null"), "known-categories")

    spelt = with_plain(sales)
    found = spelt.where("plain is not null").withColumn("category_source", F.lit("sale"))
    missing = skew_safe_left_join(spelt.where("plain is null").drop("plain"), known,
                                  ["merchant_id"])
    filled = missing.withColumn("plain", F.coalesce("from_sales", "from_list")).withColumn(
        "category_source", F.when(F.col("from_sales").isNotNull(), "merchant_sales")
        .when(F.col("from_list").isNotNull(), "merchant_list").otherwise("none"))
    columns = [F.col("plain").alias(c) if c == "category" else F.col(c) for c in sales.columns]
    return (found.select(*columns, "category_source")
            .unionByName(filled.select(*columns, "category_source")))
