"""Outputs with a home: replaced, merged, resumed and refreshed in place (made-up rows)."""

import csv
import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.small import EXAMPLE_MERCHANTS, EXAMPLE_SALES, raw_deliveries, raw_merchants, raw_sales
from tillscope import jobs
from tillscope.plans import advice, pipeline, reports
from tillscope.sources import versioned
from tillscope.sources.tables import MERCHANT_UPDATES_SCHEMA

DAY = datetime(2018, 3, 2)
RENAMED = [(1, "M1", "update", "Omega", None, 2, 1, DAY), (1, "M1", "update", "Omega", None, 2, 1, DAY)]
SOLD = ("c1", "M9", "2018-03-01 10:00:00", 500, "B1", DAY)


@pytest.fixture
def raw(spark, tmp_path):
    folder = tmp_path / "raw"
    raw_merchants(spark, EXAMPLE_MERCHANTS).write.parquet(str(folder / "merchants.parquet"))
    raw_sales(spark, EXAMPLE_SALES).write.parquet(str(folder / "historical_transactions.parquet"))
    raw_deliveries(spark, [SOLD]).write.parquet(str(folder / "new_transactions.parquet"))
    spark.createDataFrame(RENAMED, MERCHANT_UPDATES_SCHEMA).write.parquet(
        str(folder / "merchant_updates.parquet"))
    return str(folder)


def state(home):
    """Every file with the time it was written."""
    return {str(p): p.stat().st_mtime_ns for p in Path(home).rglob("*") if p.is_file()}


def report(home, name):
    with open(os.path.join(home, "reports", f"{name}.csv")) as f:
        return list(csv.reader(f))[1:]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_refresh_publishes_what_moved(spark, raw, tmp_path):
    home = str(tmp_path / "home")
    moved = {(r.section, r.item): tuple(r)[2:]
             for r in jobs.refresh_reports(spark, raw, home).collect()}
    assert moved["merchants", "m9"] == (3, 60.0, 1, 560.0)
    assert moved["merchants", "alpha"] == (1, 240.0, 4, 40.0)
    assert moved["merchants", "omega"] == (None, None, 2, 200.0)
    assert moved["months", "Mar 2018"] == (None, None, 5, 500.0)
    assert moved["months", None] == (1, -10.0, 1, -10.0)
    assert moved["installments", "installment_sales"] == (1, 200.0, 1, 200.0)
    assert report(home, "top_merchants")[0] == ["m9", "560.00", "3"]
    assert Path(home, "reports", "advice.md").read_text().startswith("# Advice")

    # Without news nothing is written and the raw history is not needed.
    os.rename(f"{raw}/historical_transactions.parquet", f"{raw}/away")
    before = state(home)
    again = jobs.refresh_reports(spark, raw, home).collect()
    assert state(home) == before
    assert all(r.old_position == r.new_position and r.old_amount == r.new_amount for r in again)

    raw_deliveries(spark, [(*SOLD[:4], "B2", DAY)]).write.mode("append").parquet(
        f"{raw}/new_transactions.parquet")
    moved = {(r.section, r.item): tuple(r)[2:]
             for r in jobs.refresh_reports(spark, raw, home).collect()}
    assert moved["merchants", "m9"] == (1, 560.0, 1, 1060.0)
    assert report(home, "top_merchants")[0] == ["m9", "1060.00", "4"]


def test_a_stopped_refresh_is_finished_by_the_next(spark, raw, tmp_path, monkeypatch):
    home = str(tmp_path / "home")
    jobs.refresh_reports(spark, raw, home)
    raw_deliveries(spark, [(*SOLD[:3], 1000, "B2", DAY)]).write.mode("append").parquet(
        f"{raw}/new_transactions.parquet")
    old = Path(home, "reports", "advice.md").read_text()
    with monkeypatch.context() as stop:
        stop.setattr(advice, "advice_document", lambda _: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.refresh_reports(spark, raw, home)
    assert Path(home, "reports", "advice.md").read_text() == old
    jobs.refresh_reports(spark, raw, home)
    assert "1,500.00" in Path(home, "reports", "advice.md").read_text()


def test_jobs_replace_merge_and_resume_in_their_home(spark, raw, tmp_path):
    home = str(tmp_path / "home")
    for job in (jobs.prepare_merchants, jobs.upsert_merchants, jobs.prepare_transactions,
                jobs.load_new_transactions, jobs.stream_clean_transactions,
                jobs.stream_monthly_sales, jobs.advice_report, jobs.top_cities):
        assert rows(job(spark, raw, home)) == rows(job(spark, raw, home)), job.__name__
    merged = versioned.current_version(spark, f"{home}/clean/merchants")
    jobs.upsert_merchants(spark, raw, home)
    assert versioned.current_version(spark, f"{home}/clean/merchants") == merged

    # Reports read the clean tables of the home, loaded deliveries included.
    os.rename(f"{raw}/historical_transactions.parquet", f"{raw}/away")
    os.rename(f"{raw}/merchants.parquet", f"{raw}/gone")
    assert jobs.top_merchants(spark, raw, home).first().merchant == "m9"
    assert report(home, "top_merchants")[0] == ["m9", "560.00", "3"]


def test_reports_share_the_totals_of_sales_they_read(spark, raw, tmp_path):
    sales, merchants = jobs.sales(spark, raw), jobs.merchants(spark, raw)
    nothing = sales.limit(1).select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                      for f in sales.schema.fields])
    sales = sales.union(nothing).union(nothing)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    written = pipeline.publish_reports(spark, sales.mapInArrow(counted, sales.schema), merchants,
                                       str(tmp_path / "reports"))
    assert read.value <= 5 * sales.count()
    for name in ("top_merchants", "avg_sale_by_merchant_state", "popular_merchant_by_city"):
        assert written[name].collect() == getattr(reports, name)(sales, merchants).collect()
    assert (written["city_category_counts"].collect()
            == reports.city_category_counts(sales).collect())
