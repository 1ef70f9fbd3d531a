"""Advice for a new merchant: where, what, when, and whether to accept
instalments.

The four ranked sections (top cities, top categories, every month, top
minutes of day) come from one ``groupingSets`` aggregate, so the sales are
scanned once; ``grouping_id`` tells the sections apart, including a real
null key from a rolled-up one. The instalment verdict is a separate global
aggregate, which returns its one row even without sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.functions.labels import category_label
from tillscope.functions.time import minute_label, month_label
from tillscope.plans.reports import installment_profit
from tillscope.session import checkpointed
from tillscope.sources.sinks import write_document, write_report_csv

AMOUNT = "purchase_amount"

# Fixed advice per section, and the two instalment verdicts.
RECOMMENDATIONS = {
    "cities": "Focus on cities with the highest total sales.",
    "categories": "Focus on categories with the highest total sales.",
    "months": "Look for months with sales spikes or seasonality.",
    "hours": "Open during hours with the highest sales.",
}
PROFITABLE = "Accepting installments is profitable under these assumptions."
NOT_PROFITABLE = "Accepting installments may not be profitable under these assumptions."

# Section name, key column in its report, and grouping_id of its grouping set
# (bits are city_id, category, month, hour from the highest).
SECTIONS = [("cities", "city_id", 0b0111), ("categories", "category", 0b1011),
            ("months", "month", 0b1101), ("hours", "hour", 0b1110)]
SECTION_ORDER = ["cities", "categories", "months", "hours", "installments"]
INSTALLMENT_ITEMS = ["installment_sales", "gross_profit", "expected_loss", "net_profit"]


def advice_sections(sales: DataFrame, n: int = 5) -> DataFrame:
    """The four ranked sections: section, position, item, total_sales,
    num_sales. Cities, categories and hours keep their top ``n`` by total
    (null totals last, ties by key); months keep every month in label order.

    One aggregate over the grouping sets, then one window partitioned by
    section whose order switches per section, so the sales are scanned and
    aggregated once (separate branches per section would each rescan them).
    """
    keyed = sales.select(F.col("city_id"), category_label().alias("category"),
                         month_label("purchase_date").alias("month"),
                         minute_label("purchase_date").alias("hour"), AMOUNT)
    totals = keyed.groupingSets(
        [["city_id"], ["category"], ["month"], ["hour"]], "city_id", "category", "month", "hour"
    ).agg(F.grouping_id().alias("_gid"), F.sum(AMOUNT).alias("total_sales"),
          F.count(F.lit(1)).alias("num_sales"))
    section = F.lit(None).cast("string")
    item = F.lit(None).cast("string")
    for name, key, gid in SECTIONS:
        section = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(section)
        item = F.when(F.col("_gid") == gid, F.col(key).cast("string")).otherwise(item)
    labelled = totals.select(section.alias("section"), item.alias("item"), "total_sales",
                             "num_sales")
    months = F.col("section") == "months"
    order = [F.when(~months, F.col("total_sales")).desc_nulls_last(),
             F.when(months, F.col("item")).asc_nulls_first(),
             F.when(~months, F.col("item")).asc_nulls_last()]
    ranked = labelled.withColumn("position", F.row_number().over(
        Window.partitionBy("section").orderBy(*order)).cast("int"))
    return ranked.where(months | (F.col("position") <= n)).select(
        "section", "position", "item", "total_sales", "num_sales")


def _recommendation(section: Column) -> Column:
    expr = F.lit(None).cast("string")
    for name, text in RECOMMENDATIONS.items():
        expr = F.when(section == name, F.lit(text)).otherwise(expr)
    return expr


def advice_report(sales: DataFrame, n: int = 5) -> DataFrame:
    """The advice table over ``sales``, see :func:`advice_table`."""
    return advice_table(advice_sections(sales, n), installment_profit(sales))


def section_report(sections: DataFrame, section: str) -> DataFrame:
    """One ranked section as the report it stands for, such as the top cities."""
    keys = {name: key for name, key, _ in SECTIONS}
    return (sections.where(F.col("section") == section).orderBy("position")
            .select(F.col("item").alias(keys[section]), "total_sales", "num_sales"))


def advice_table(sections: DataFrame, profit: DataFrame) -> DataFrame:
    """The four ranked sections and four instalment rows (sales, gross profit,
    expected loss, net profit), each row with its section's recommendation.
    Rows in section order, then position."""
    ranked = sections.select(
        "section", "position", "item", F.col("total_sales").cast("double").alias("amount"),
        "num_sales", _recommendation(F.col("section")).alias("recommendation"))
    verdict = F.when(F.col("profitable"), F.lit(PROFITABLE)).otherwise(F.lit(NOT_PROFITABLE))
    items = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("item"),
                               F.col(name).cast("double").alias("amount"))
                      for i, name in enumerate(INSTALLMENT_ITEMS)])
    installments = profit.select(verdict.alias("recommendation"), F.inline(items)).select(
        F.lit("installments").alias("section"), "position", "item", "amount",
        F.lit(None).cast("bigint").alias("num_sales"), "recommendation")
    order = F.array_position(F.array(*[F.lit(s) for s in SECTION_ORDER]), F.col("section"))
    return ranked.unionByName(installments).orderBy(order, "position")


def advice_document(rows: list) -> str:
    """The advice as Markdown, from the collected advice table (a few dozen
    rows: top lists, one row per month, four instalment figures)."""
    titles = {"cities": "Recommended cities", "categories": "Recommended categories",
              "months": "Sales by month", "hours": "Recommended times of day",
              "installments": "Instalments"}
    lines = ["# Advice for a new merchant", ""]
    for section in SECTION_ORDER:
        part = [r for r in rows if r["section"] == section]
        lines += [f"## {titles[section]}", ""]
        if section == "installments":
            lines += [f"- {r['item']}: {r['amount']:,.2f}" for r in part]
        else:
            lines += ["| position | item | total sales | sales |", "| --- | --- | --- | --- |"]
            lines += [f"| {r['position']} | {'(no date)' if r['item'] is None else r['item']} | "
                      f"{'' if r['amount'] is None else format(r['amount'], ',.2f')} | "
                      f"{r['num_sales']} |" for r in part]
        recommendation = part[0]["recommendation"] if part else RECOMMENDATIONS.get(section, "")
        lines += ["", f"Recommendation: {recommendation}", ""]
    return "\n".join(lines)


def write_advice(spark: SparkSession, sections: DataFrame, profit: DataFrame,
                 out_dir: str) -> DataFrame:
    """Write the four ranked sections as CSV reports and the advice as one
    Markdown file under ``out_dir``; returns the advice table.

    ``sections`` and ``profit`` come from :func:`advice_sections` and
    :func:`tillscope.plans.reports.installment_profit`, computed and saved.
    """
    advice = checkpointed(advice_table(sections, profit))
    for name, _, _ in SECTIONS:
        write_report_csv(section_report(sections, name), f"{out_dir}/advice_{name}.csv")
    write_document(spark, advice_document([r.asDict() for r in advice.collect()]),
                   f"{out_dir}/advice.md")
    return advice
