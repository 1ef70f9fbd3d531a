"""Where a new merchant meets demand and competitors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.operators.aggregate import AMOUNT
from tillscope.operators.components import connected_components
from tillscope.operators.joins import skew_safe_left_join
from tillscope.plans.prepare import apply_cleaning_rules
from tillscope.session import saved


def sales_in_known_places(sales: DataFrame) -> DataFrame:
    """Sales with a city (not null, not the unknown city -1) and a category (not null, not '')."""
    return sales.where("city_id is not null and city_id <> '-1' "
                       "and category is not null and category <> ''")


def market_gaps(sales: DataFrame) -> DataFrame:
    """What every category sells in every city against what the market suggests.

    ``expected_sales`` is what the pair would sell if the city bought like the
    whole market: the city's total times the category's share of all sales. A
    positive ``gap`` is demand that the city's merchants leave. Pairs without a
    sale are listed too, so there are cities times categories rows.
    """
    per_merchant = sales_in_known_places(sales).groupBy("city_id", "category", "merchant_id").agg(
        F.sum(AMOUNT).alias("amount"))
    pairs = saved(per_merchant.groupBy("city_id", "category").agg(
        F.count("merchant_id").alias("num_merchants"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("total_sales")), "pairs")

    cities = pairs.groupBy("city_id").agg(F.sum("total_sales").alias("city_total"))
    categories = pairs.groupBy("category").agg(F.sum("total_sales").alias("category_total"))
    listed = categories.agg(F.collect_list(F.struct("category", "category_total"))).scalar()
    grid = cities.select("city_id", "city_total", F.inline(listed))
    market = pairs.agg(F.sum("total_sales").cast("double")).scalar()
    expected = F.try_divide(
        F.col("city_total").cast("double") * F.col("category_total").cast("double"), market)
    total = F.coalesce("total_sales", F.lit(0).cast("decimal(22,2)"))
    return grid.join(pairs, ["city_id", "category"], "left").select(
        "city_id", "category",
        F.coalesce("num_merchants", F.lit(0)).cast("long").alias("num_merchants"),
        total.alias("total_sales"), expected.alias("expected_sales"),
        (expected - total.cast("double")).alias("gap"))


def merchant_operators(raw_merchants: DataFrame) -> DataFrame:
    """(merchant_id, operator) for every clean merchant key that has a group.

    Keys that share a merchant group belong to one operator, also through other
    keys, and the operator is named by the smallest of them. All raw rows count,
    as a key's repeated rows may name different groups.
    """
    listed = saved(apply_cleaning_rules(raw_merchants).select("merchant_id", "merchant_group_id")
                   .dropna().distinct(), "merchant-groups")
    first = listed.groupBy("merchant_group_id").agg(F.min("merchant_id").alias("first"))
    links = skew_safe_left_join(listed, first, ["merchant_group_id"])
    return connected_components(links.select(F.col("merchant_id").alias("src"),
                                             F.col("first").alias("dst"))
                                ).toDF("merchant_id", "operator")


def operator_market_shares(sales: DataFrame, raw_merchants: DataFrame) -> DataFrame:
    """How far one operator dominates each category in each city.

    Shops of one operator count as one competitor; a merchant without a group is
    its own. ``concentration`` is the sum of all operators' squared shares of the
    sales: 1 for a monopoly, 1 / ``num_operators`` among equals. Sales shrink to
    one row per city, category and merchant before they meet the operators.
    """
    per_merchant = (sales_in_known_places(sales).where("merchant_id is not null")
                    .groupBy("city_id", "category", "merchant_id").agg(F.count("*").alias("n")))
    known = merchant_operators(raw_merchants)
    per_operator = (per_merchant.join(known, "merchant_id", "left")
                    .groupBy("city_id", "category",
                             F.coalesce("operator", "merchant_id").alias("operator"))
                    .agg(F.count("*").alias("merchants"), F.sum("n").alias("n")))
    square = F.col("n").cast("decimal(19,0)") * F.col("n")
    return (per_operator.groupBy("city_id", "category")
            .agg(F.sum("merchants").alias("num_merchants"), F.count("*").alias("num_operators"),
                 F.sum("n").alias("num_sales"), F.min(F.struct(-F.col("n"), "operator")).alias("top"),
                 F.max("n").alias("most"), F.sum(square).cast("double").alias("squares"))
            .select("city_id", "category", "num_merchants", "num_operators", "num_sales",
                    F.col("top.operator").alias("leader"),
                    (F.col("most") / F.col("num_sales")).alias("leader_share"),
                    (F.col("squares") / F.pow("num_sales", F.lit(2))).alias("concentration")))
