"""Entry points: one function per job, taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the raw inputs as one Parquet file per
table (``merchants.parquet``, ``historical_transactions.parquet``,
``new_transactions.parquet``, ``merchant_updates.parquet``,
``data_dictionary.parquet``). Reports start from the raw tables and clean
them lazily, so Catalyst prunes every scan to the columns a report needs.
Jobs that leave files behind take a ``home`` folder as well: clean tables,
reports and streams have fixed places there, which the next run replaces, merges
into or resumes, and reports read the clean tables that ``home`` holds. Without
one they write to a new folder below the session's shared work folder.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillscope.functions.labels import UNKNOWN_CATEGORY
from tillscope.functions.time import parse_timestamp_text
from tillscope.operators import cleaning
from tillscope.plans import (advice, categories, customers, declines, markets, modelling, pipeline,
                             places, prepare, profiling, reports, sketches)
from tillscope.plans import merchants as upkeep
from tillscope.session import checkpointed, fresh_dir, output_path, saved
from tillscope.sources import versioned
from tillscope.sources.sinks import write_report_csv, write_table
from tillscope.streaming import deliveries, redeliveries, restatements, screening, streams
from tillscope.sources.tables import (
    read_data_dictionary,
    read_merchant_updates,
    read_merchants,
    read_new_transactions,
    read_transactions,
    table_path,
)


def raw_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_merchants(spark, table_path(data_dir, "merchants"))


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_transactions(spark, table_path(data_dir, "historical_transactions"))


def raw_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_new_transactions(spark, table_path(data_dir, "new_transactions"))


def raw_merchant_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_merchant_updates(spark, table_path(data_dir, "merchant_updates"))


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_data_dictionary(spark, table_path(data_dir, "data_dictionary"))


def sales(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """The clean sales that ``home`` holds, else computed lazily from the raw sale table."""
    if home and versioned.current_version(spark, f"{home}/{pipeline.CLEAN_SALES}") is not None:
        return deliveries.read_sale_table(spark, f"{home}/{pipeline.CLEAN_SALES}")
    return prepare.clean_transactions(raw_transactions(spark, data_dir))


def merchants(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """The clean merchants that ``home`` holds, else computed lazily from the raw table."""
    if home and versioned.current_version(spark, f"{home}/{pipeline.CLEAN_MERCHANTS}") is not None:
        return versioned.read_current(spark, f"{home}/{pipeline.CLEAN_MERCHANTS}")
    return prepare.clean_merchants(raw_merchants(spark, data_dir))


# -- cleaning -----------------------------------------------------------------

def prepare_merchants(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    return prepare.prepare_merchants(spark, table_path(data_dir, "merchants"),
                                     output_path(spark, home, pipeline.CLEAN_MERCHANTS))


def prepare_transactions(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    return prepare.prepare_transactions(spark, table_path(data_dir, "historical_transactions"),
                                        output_path(spark, home, pipeline.CLEAN_SALES))


# -- reports ------------------------------------------------------------------

def _written_report(spark: SparkSession, name: str, report: DataFrame,
                    home: str | None) -> DataFrame:
    """Materialise a report once, write it as one CSV file with a header row
    and return the materialised rows (in order)."""
    rows = checkpointed(report)
    write_report_csv(rows, output_path(spark, home, f"{pipeline.REPORTS}/{name}.csv"))
    return rows


def _sale_report(spark: SparkSession, data_dir: str, home: str | None,
                 report: Callable[..., DataFrame]) -> DataFrame:
    return _written_report(spark, report.__name__, report(sales(spark, data_dir, home)), home)


def _merchant_report(spark: SparkSession, data_dir: str, home: str | None,
                     report: Callable[..., DataFrame]) -> DataFrame:
    rows = report(sales(spark, data_dir, home), merchants(spark, data_dir, home))
    return _written_report(spark, report.__name__, rows, home)


def top_merchants(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    return _merchant_report(spark, data_dir, home, reports.top_merchants)


def avg_sale_by_merchant_state(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    return _merchant_report(spark, data_dir, home, reports.avg_sale_by_merchant_state)


def top_times_by_category(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    return _sale_report(spark, data_dir, home, reports.top_times_by_category)


def popular_merchant_by_city(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    return _merchant_report(spark, data_dir, home, reports.popular_merchant_by_city)


def city_category_counts(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    return _sale_report(spark, data_dir, home, reports.city_category_counts)


def top_cities(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    return _sale_report(spark, data_dir, home, reports.top_cities)


def top_categories(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    return _sale_report(spark, data_dir, home, reports.top_categories)


def monthly_sales(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    return _sale_report(spark, data_dir, home, reports.monthly_sales)


def monthly_sales_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_sales_chronological(sales(spark, data_dir))


def top_times(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    return _sale_report(spark, data_dir, home, reports.top_times)


def top_clock_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_clock_hours(sales(spark, data_dir))


def installment_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.installment_profit(sales(spark, data_dir))


def installment_profit_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.installment_profit_by_term(sales(spark, data_dir))


def installment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.installment_mix(sales(spark, data_dir))


def amount_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.amount_band_counts(sales(spark, data_dir))


def merchant_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.merchant_sales_summary(sales(spark, data_dir), merchants(spark, data_dir))


def merchant_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.merchant_monthly_sales(sales(spark, data_dir), merchants(spark, data_dir))


def city_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.city_monthly_sales(sales(spark, data_dir))


def category_share_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_share_by_city(sales(spark, data_dir))


def card_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.card_spend_summary(sales(spark, data_dir))


def distinct_cards_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_cards_by_month(sales(spark, data_dir))


def cumulative_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cumulative_monthly_sales(sales(spark, data_dir))


def category_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_month_growth(sales(spark, data_dir))


def monthly_sales_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_sales_spikes(sales(spark, data_dir))


def weekday_hour_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekday_hour_sales(sales(spark, data_dir))


def state_city_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.state_city_rollup(sales(spark, data_dir))


def merchant_rank_in_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.merchant_rank_in_city(sales(spark, data_dir), merchants(spark, data_dir))


def top_merchants_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_merchants_by_month(sales(spark, data_dir), merchants(spark, data_dir))


def top_merchants_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_merchants_by_state(sales(spark, data_dir), merchants(spark, data_dir))


def shared_merchant_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.shared_merchant_labels(sales(spark, data_dir), merchants(spark, data_dir))


def unknown_merchant_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unknown_merchant_sales(sales(spark, data_dir), merchants(spark, data_dir))


def idle_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.idle_merchants(merchants(spark, data_dir), sales(spark, data_dir))


def enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_dir(spark, "enriched-transactions")
    write_table(reports.enriched_transactions(sales(spark, data_dir), merchants(spark, data_dir)),
                path)
    return spark.read.parquet(path)


def installment_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.installment_receivables(sales(spark, data_dir))


def category_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.category_basket_rules(sales(spark, data_dir))


def card_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.card_cohort_retention(sales(spark, data_dir))


def market_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.market_gaps(sales(spark, data_dir))


def operator_market_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.operator_market_shares(sales(spark, data_dir), raw_merchants(spark, data_dir))


def repair_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.repair_categories(sales(spark, data_dir), merchants(spark, data_dir))


def city_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.city_catchment(sales(spark, data_dir))


def declined_sale_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return declines.declined_sale_outcomes(sales(spark, data_dir))


# -- generic cleaning operators over the clean sales ---------------------------

def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fill_nulls(sales(spark, data_dir),
                {"category": UNKNOWN_CATEGORY, "city_id": "-1", "installments": 0})


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cast_columns(raw_transactions(spark, data_dir),
                {"purchase_amount": "double", "installments": "smallint",
                 "city_id": "string", "purchase_date": "timestamp_ntz"})


def range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.range_filtered_sales(sales(spark, data_dir), Decimal("0.00"),
                                        Decimal("10000.00"))


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedup_rows(sales(spark, data_dir))


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_merchants(spark, data_dir).limit(10000)


def parse_purchase_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_transactions(spark, data_dir)
    return raw.select("purchase_date",
                      parse_timestamp_text("purchase_date").alias("purchase_ts"))


def quarantine_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_dir(spark, "quarantine")
    write_table(sales(spark, data_dir), path + "-clean")
    write_table(prepare.quarantine_rows(raw_transactions(spark, data_dir)), path)
    quarantined = spark.read.parquet(path)
    write_report_csv(prepare.quarantine_counts(quarantined), path + "-counts.csv")
    return quarantined


def merchant_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_merchants(spark, data_dir)
    conflicts = prepare.merchant_key_conflicts(raw)
    write_table(prepare.conflicting_merchant_rows(raw, conflicts),
                fresh_dir(spark, "merchant-conflicts"))
    return conflicts


# -- profiles of the raw tables ---------------------------------------------------

def _raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {"merchants": raw_merchants(spark, data_dir),
            "historical_transactions": raw_transactions(spark, data_dir)}


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_profile(_raw_tables(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_numeric(_raw_tables(spark, data_dir), exact=True)


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_numeric(_raw_tables(spark, data_dir), exact=False)


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_categorical(_raw_tables(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.amount_histogram(raw_transactions(spark, data_dir))


def amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.amount_density(raw_transactions(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.top_values(raw_transactions(spark, data_dir))


def merchant_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.merchant_correlation(raw_merchants(spark, data_dir))


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.monthly_counts(raw_transactions(spark, data_dir))


def column_profile_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_profile_documented(_raw_tables(spark, data_dir),
                                               data_dictionary(spark, data_dir))


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual schemas come from the files themselves, not the declared ones."""
    tables = {name: spark.read.parquet(table_path(data_dir, name))
              for name in ("merchants", "historical_transactions", "new_transactions")}
    return profiling.schema_check(tables, data_dictionary(spark, data_dir),
                                  inherits={"new_transactions": "historical_transactions"})


def raw_data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.raw_data_profile(raw_merchants(spark, data_dir),
                                      raw_transactions(spark, data_dir))


# -- merchant reference upkeep and deliveries ------------------------------------

def merchant_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return upkeep.clean_changes(raw_merchant_updates(spark, data_dir))


def upsert_merchants(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """Merge the change log into the clean merchant table, which is prepared
    first if there is none; a log without news changes nothing."""
    table = output_path(spark, home, pipeline.CLEAN_MERCHANTS)
    if versioned.current_version(spark, table) is None:
        prepare.prepare_merchants(spark, table_path(data_dir, "merchants"), table)
    versioned.commit_changes(spark, table, upkeep.upsert_merchants(
        versioned.read_current(spark, table), merchant_changes(spark, data_dir)))
    return versioned.read_current(spark, table)


def merchant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_dir(spark, "merchant-history")
    write_table(upkeep.merchant_history(merchants(spark, data_dir),
                                        merchant_changes(spark, data_dir)), path)
    return spark.read.parquet(path)


def transactions_with_merchant_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    new_sales = prepare.clean_transactions(
        deliveries.latest_deliveries(raw_new_transactions(spark, data_dir)))
    return upkeep.label_as_of(new_sales, merchants(spark, data_dir),
                              merchant_changes(spark, data_dir))


def load_new_transactions(spark: SparkSession, data_dir: str, home: str | None = None,
                          ) -> DataFrame:
    """Load the deliveries that the clean sale table lacks; it starts from the
    history if there is none."""
    table = output_path(spark, home, pipeline.CLEAN_SALES)
    if versioned.current_version(spark, table) is None:
        prepare.start_sale_table(spark, table, sales(spark, data_dir))
    deliveries.load_deliveries(spark, table, raw_new_transactions(spark, data_dir))
    return deliveries.read_sale_table(spark, table)


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales that redeliveries dropped and added; return what each one changed."""
    compared = saved(redeliveries.compare_redeliveries(raw_new_transactions(spark, data_dir)),
                     "compared-sales")
    write_table(redeliveries.changed_sales(compared), fresh_dir(spark, "redelivery-changes"))
    return redeliveries.redelivery_audit(compared)


def monthly_sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return restatements.monthly_sales_restatements(
        sales(spark, data_dir), prepare.clean_transactions(raw_new_transactions(spark, data_dir)))


def screen_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deliveries fit for loading and those held back, each apart."""
    raw = raw_new_transactions(spark, data_dir)
    screened = checkpointed(screening.screen_deliveries(sales(spark, data_dir),
                                                        prepare.clean_transactions(raw)))
    path = fresh_dir(spark, "screened")
    for rows, name in zip(screening.split_deliveries(raw, screened), ("passed", "held")):
        write_table(rows, f"{path}/{name}")
    return screened


def _streamed(spark: SparkSession, data_dir: str, home: str | None,
              job: Callable[..., DataFrame]) -> DataFrame:
    """Run a stream over the deliveries it has not seen yet, one file a batch.

    A stream reads folders or patterns; this pattern fits the table whether it
    is one file or a folder to which deliveries are added.
    """
    landing = table_path(data_dir, "new_transactions")
    output = output_path(spark, home, f"streams/{job.__name__}")
    return job(spark, f"{landing[:-1]}[{landing[-1]}]", output, output + "-checkpoint")


def stream_clean_transactions(spark: SparkSession, data_dir: str,
                              home: str | None = None) -> DataFrame:
    return _streamed(spark, data_dir, home, streams.stream_clean_transactions)


def stream_monthly_sales(spark: SparkSession, data_dir: str,
                         home: str | None = None) -> DataFrame:
    return _streamed(spark, data_dir, home, streams.stream_monthly_sales)


def stream_hourly_sales(spark: SparkSession, data_dir: str,
                        home: str | None = None) -> DataFrame:
    return _streamed(spark, data_dir, home, streams.stream_hourly_sales)


def stream_merchant_totals(spark: SparkSession, data_dir: str,
                           home: str | None = None) -> DataFrame:
    return _streamed(spark, data_dir, home, streams.stream_merchant_totals)


# -- advice and the full run ----------------------------------------------------

def advice_report(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """Write the advice sections and document; return the advice table."""
    rows = sales(spark, data_dir, home)
    return advice.write_advice(spark, checkpointed(advice.advice_sections(rows)),
                               checkpointed(reports.installment_profit(rows)),
                               output_path(spark, home, pipeline.REPORTS))


def run_all_reports(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    return pipeline.run_all_reports(
        spark, table_path(data_dir, "merchants"), table_path(data_dir, "historical_transactions"),
        home or fresh_dir(spark, "run"), dictionary=data_dictionary(spark, data_dir))


def refresh_reports(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """Load new deliveries and merchant changes, publish the reports, tell what moved."""
    return pipeline.refresh_reports(
        spark, home or fresh_dir(spark, "run"), table_path(data_dir, "merchants"),
        table_path(data_dir, "historical_transactions"), raw_new_transactions(spark, data_dir),
        raw_merchant_updates(spark, data_dir))


# -- approximate answers and models ------------------------------------------------

def approx_distinct_cards_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_cards_by_merchant(sales(spark, data_dir),
                                                      merchants(spark, data_dir))


def approx_amount_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_amount_quantiles_by_category(sales(spark, data_dir))


def approx_top_merchants_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_top_merchants_by_count(sales(spark, data_dir))


def merchant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.merchant_segments(sales(spark, data_dir), merchants(spark, data_dir))


def monthly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.monthly_sales_forecast(sales(spark, data_dir))


def decline_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.decline_rate_by_category(sales(spark, data_dir))


def repeat_cards_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.repeat_cards_by_merchant(sales(spark, data_dir), merchants(spark, data_dir))
