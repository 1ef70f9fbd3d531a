"""Jobs without a fixed result, checked against brute force and their parts."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from tillscope import jobs
from tillscope.plans import profiling


def test_segments_cover_every_merchant_once(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    segments = jobs.merchant_segments(spark, data_dir)
    keys = jobs.sales(spark, data_dir).where(F.col("merchant_id").isNotNull()).select(
        "merchant_id").distinct()
    assert segments.count() == keys.count() == segments.select("merchant_id").distinct().count()
    ids = sorted(r.segment for r in segments.select("segment").distinct().collect())
    assert ids == list(range(5))
    volume = {r.segment: r.v for r in segments.groupBy("segment").agg(
        F.avg(F.log1p("num_sales")).alias("v")).collect()}
    assert [volume[i] for i in ids] == sorted(volume.values())


def test_raw_profile_sections_equal_their_jobs(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    profile = jobs.raw_data_profile(spark, data_dir)
    hist = {int(r.item): r.value for r in profile.where("section = 'histogram'").collect()}
    assert hist == {r.bin: float(r["count"]) for r in jobs.amount_histogram(spark, data_dir).collect()}
    nulls = {(r.table_name, r.column_name): r.value
             for r in profile.where("section = 'columns'").collect()}
    assert nulls == {(r.table_name, r.column_name): r.null_fraction
                     for r in jobs.column_profile(spark, data_dir).collect()}
    months = profile.where("section = 'monthly_counts'").agg(F.sum("value")).first()[0]
    readable = jobs.parse_purchase_dates(spark, data_dir).where(
        F.col("purchase_ts").isNotNull()).count()
    assert months == readable
    assert profiling.HISTOGRAM_BINS == len(hist)
