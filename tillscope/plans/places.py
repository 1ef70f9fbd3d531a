"""How customers move between cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.operators.aggregate import AMOUNT


def city_catchment(sales: DataFrame) -> DataFrame:
    """Where each city's customers come from.

    A card's home city is the one with most of its sales, ties to the smallest.
    For every pair of a home city and a city where its cards buy: the cards, their
    sales and ``share``, their part of all sales in the city. Sales without a
    known city are left out. Sales shrink to one row per card and city first.
    """
    per_card = (sales.where("city_id is not null and city_id <> '-1'").groupBy("card_id", "city_id")
                .agg(F.count("*").alias("n"), F.sum(AMOUNT).alias("amount")))
    home = F.min(F.struct(-F.col("n"), "city_id")).over(Window.partitionBy("card_id"))["city_id"]
    pairs = (per_card.withColumn("home_city", home).groupBy("home_city", "city_id")
             .agg(F.count("*").alias("num_cards"), F.sum("n").alias("num_sales"),
                  F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("total_sales")))
    city = F.sum("num_sales").over(Window.partitionBy("city_id"))
    return pairs.withColumn("share", F.col("num_sales") / city)
