"""From the raw files to the clean layer, every report and the advice document,
in one full run or by bringing an earlier run up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.functions.labels import category_label
from tillscope.plans import advice, prepare, reports
from tillscope.plans import merchants as upkeep
from tillscope.plans.profiling import missing_required_columns, schema_check
from tillscope.session import checkpointed
from tillscope.sources import versioned
from tillscope.sources.sinks import write_report_csv
from tillscope.streaming import deliveries

# Where a home folder keeps its clean tables and published reports.
CLEAN_MERCHANTS = "clean/merchants"
CLEAN_SALES = "clean/transactions"
REPORTS = "reports"

# Raw columns the cleaning and the reports read.
REQUIRED_COLUMNS = {
    "merchants": ["merchant_id", "merchant_name", "category", "city_id"],
    "historical_transactions": ["merchant_id", "city_id", "state_id", "category",
                                "purchase_date", "purchase_amount", "installments"],
}

class MissingColumns(RuntimeError):
    """Raised before cleaning when a raw table lacks a needed column."""


def publish_reports(spark: SparkSession, sales: DataFrame, merchants: DataFrame, out_dir: str,
                    ) -> dict[str, DataFrame]:
    """Write every report as ``<name>.csv`` and the advice as ``advice.md`` in ``out_dir``.

    Only the clean tables are read. Two reports each start from the same merchant
    totals, which are added up once. Each report is computed once and saved, so
    its sort runs in parallel and only the file is written by one task; the top
    cities, categories and times and the monthly sales are the advice's own
    sections. Returns the written rows by report, in the order of writing.
    """
    written: dict[str, DataFrame] = {}

    def write(name: str, report: DataFrame) -> None:
        written[name] = checkpointed(report)
        write_report_csv(written[name], f"{out_dir}/{name}.csv")

    by_state = checkpointed(reports.merchant_totals(sales, ["state_id"]))
    write("top_merchants", reports.top_merchants(by_state, merchants))
    write("avg_sale_by_merchant_state", reports.avg_sale_by_merchant_state(by_state, merchants))
    write("top_times_by_category", reports.top_times_by_category(sales))
    by_category = checkpointed(reports.merchant_totals(
        sales.withColumn("category", category_label()), ["city_id", "category"], amount=None))
    write("popular_merchant_by_city", reports.popular_merchant_by_city(by_category, merchants))
    write("city_category_counts", reports.city_category_counts(by_category))
    sections = checkpointed(advice.advice_sections(sales))
    for name, section in [("top_cities", "cities"), ("top_categories", "categories"),
                          ("monthly_sales", "months"), ("top_times", "hours")]:
        write(name, advice.section_report(sections, section))
    write("installment_profit", reports.installment_profit(sales))
    written["advice_report"] = advice.write_advice(spark, sections, written["installment_profit"],
                                                   out_dir)
    return written


def run_all_reports(spark: SparkSession, merchants_path: str, transactions_path: str,
                    out_dir: str, dictionary: DataFrame | None = None) -> DataFrame:
    """Build the clean layer and every report under ``out_dir``.

    Steps run in order and stop at the first failure, so later outputs are
    not written. Outputs replace earlier ones, so a rerun gives the same
    files. Returns one row per output with its row count.
    """
    raw = {"merchants": spark.read.parquet(merchants_path) if not merchants_path.endswith(".csv")
           else spark.read.options(header=True).csv(merchants_path),
           "historical_transactions": spark.read.parquet(transactions_path)}
    missing = missing_required_columns(raw, REQUIRED_COLUMNS)
    if missing:
        raise MissingColumns(f"raw tables lack required columns: {missing}")
    if dictionary is not None:
        # Recorded beside the outputs: columns that differ from the dictionary.
        write_report_csv(schema_check(raw, dictionary).where(F.col("status") != "ok"),
                         f"{out_dir}/schema_check.csv")

    merchants = prepare.prepare_merchants(spark, merchants_path, f"{out_dir}/{CLEAN_MERCHANTS}")
    sales = prepare.prepare_transactions(spark, transactions_path, f"{out_dir}/{CLEAN_SALES}")
    outputs = {"prepare_merchants": merchants, "prepare_transactions": sales}
    outputs |= publish_reports(spark, sales, merchants, f"{out_dir}/{REPORTS}")
    return spark.createDataFrame([(name, df.count()) for name, df in outputs.items()],
                                 "output string, rows bigint")


def key_figures(written: dict[str, DataFrame]) -> DataFrame:
    """Section, item, position and amount of the top merchants and all advice."""
    place = F.row_number().over(Window.orderBy(F.col("total_sales").desc_nulls_last(),
                                               F.col("merchant").asc_nulls_last()))
    top = written["top_merchants"].select(
        F.lit("merchants").alias("section"), F.col("merchant").alias("item"),
        place.alias("position"), F.col("total_sales").cast("double").alias("amount"))
    return top.unionByName(written["advice_report"].select("section", "item", "position", "amount"))


def moved_figures(old: DataFrame, new: DataFrame) -> DataFrame:
    """Position and amount of every item before and after, null where it is missing."""
    o, n = old.alias("o"), new.alias("n")
    same = (F.col("o.section") == F.col("n.section")) & F.col("o.item").eqNullSafe(F.col("n.item"))
    return o.join(n, same, "full").select(
        F.coalesce("o.section", "n.section").alias("section"),
        F.coalesce("o.item", "n.item").alias("item"),
        F.col("o.position").alias("old_position"), F.col("o.amount").alias("old_amount"),
        F.col("n.position").alias("new_position"), F.col("n.amount").alias("new_amount"))


def refresh_reports(spark: SparkSession, home: str, merchants_path: str, transactions_path: str,
                    new_rows: DataFrame, updates: DataFrame) -> DataFrame:
    """Bring the clean tables in ``home`` up to date, publish every report again
    and return what moved.

    Only deliveries that are not loaded yet are cleaned; the raw history and
    merchant list are read once, when ``home`` has no clean tables. The reports
    record which state of the tables they show: a rerun without new data writes
    nothing, and one after a stop publishes what the stopped run did not.
    """
    clean_merchants, clean_sales = f"{home}/{CLEAN_MERCHANTS}", f"{home}/{CLEAN_SALES}"
    figures = f"{home}/{REPORTS}/_figures"
    if versioned.current_version(spark, clean_merchants) is None:
        prepare.prepare_merchants(spark, merchants_path, clean_merchants)
    if versioned.current_version(spark, clean_sales) is None:
        prepare.prepare_transactions(spark, transactions_path, clean_sales)

    def tables() -> tuple[DataFrame, DataFrame]:
        return (deliveries.read_sale_table(spark, clean_sales),
                versioned.read_current(spark, clean_merchants))

    if versioned.current_version(spark, figures) is None:
        sales, merchants = tables()
        start = key_figures({"top_merchants": reports.top_merchants(sales, merchants),
                             "advice_report": advice.advice_report(sales)})
        versioned.commit_version(spark, figures, start.withColumn("state", F.lit("unpublished")))
    old = versioned.read_current(spark, figures)

    versioned.commit_changes(spark, clean_merchants, upkeep.upsert_merchants(
        versioned.read_current(spark, clean_merchants), upkeep.clean_changes(updates)))
    deliveries.load_deliveries(spark, clean_sales, new_rows)
    state = "-".join(str(n) for n in (
        versioned.current_version(spark, clean_merchants),
        versioned.current_version(spark, clean_sales),
        deliveries.loaded_deliveries(spark, clean_sales).count()))
    if old.first()["state"] == state:
        return moved_figures(old, old)
    written = publish_reports(spark, *tables(), f"{home}/{REPORTS}")
    versioned.commit_version(spark, figures, key_figures(written).withColumn("state", F.lit(state)))
    return moved_figures(old, versioned.read_current(spark, figures))
