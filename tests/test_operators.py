"""Operators and column functions on small made-up inputs."""

import math
import random
from decimal import Decimal

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillscope.functions import clean_text, minute_label, month_label, parse_timestamp_text
from tillscope.operators import (
    cast_columns,
    dedup_by_key,
    dedup_rows,
    fill_nulls,
    normalize_strings,
    range_filter,
    rank_within_groups,
)
from tillscope.operators.quantiles import approx_quantiles, exact_quantiles
from tillscope.plans.profiling import describe_categorical


def test_clean_text_strips_spaces_only(spark):
    df = spark.createDataFrame([(" Ab ",), ("\tX ",), ("  ",), (None,)], "s string")
    got = [r[0] for r in df.select(clean_text("s")).collect()]
    assert got == ["ab", "\tx", "", None]


def test_parse_timestamp_text(spark):
    texts = ["2017-01-05 13:07:00", "2017-01-05T13:07:00", "2017-02-30 12:00:00",
             "0000-00-00 00:00:00", "31/12/2017 10:15", "N/A", "", None, " 2017-01-05 13:07:00"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_timestamp_text("s")).collect()]
    assert [g is not None for g in got] == [True, True] + [False] * 7


def test_labels_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2017-03-12 02:30:00",)], "s string").select(
            parse_timestamp_text("s").alias("t"))
        assert df.select(minute_label("t"), month_label("t")).first() == ("0230", "Mar 2017")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_normalize_strings_defaults_and_unknown_names(spark):
    df = spark.createDataFrame([(" A ", 1, " B ")], "a string, n int, b string")
    assert normalize_strings(df).first() == ("a", 1, "b")
    assert normalize_strings(df, ["b", "missing"], case="upper").first() == (" A ", 1, "B")
    assert normalize_strings(df, []).first() == (" A ", 1, " B ")
    assert normalize_strings(df, ["a"], case="keep").first() == ("A", 1, " B ")


def test_fill_nulls_changes_only_nulls(spark):
    df = spark.createDataFrame([(None, "", None), ("x", None, 5)], "c string, city string, i int")
    got = fill_nulls(df, {"c": "Unknown", "city": "-1", "i": 0}).collect()
    assert [tuple(r) for r in got] == [("Unknown", "", 0), ("x", "-1", 5)]
    assert fill_nulls(df, {}).collect() == df.collect()


def test_cast_columns_gives_null_instead_of_failing(spark):
    df = spark.createDataFrame([("x", "2017-02-30 12:00:00", "99999"), ("7", "2017-01-01 00:00:00", "3")],
                               "a string, d string, s string")
    got = cast_columns(df, {"a": "int", "d": "timestamp_ntz", "s": "smallint"}).collect()
    assert got[0]["a"] is None and got[0]["d"] is None and got[0]["s"] is None
    assert got[1]["a"] == 7 and got[1]["s"] == 3 and got[1]["d"] is not None


def test_range_filter_bounds(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (-1.0,), (11.0,), (None,), (float("nan"),)], "x double")
    assert sorted(r.x for r in range_filter(df, "x", 0, 10).collect()) == [0.0, 10.0]
    lower_only = [r.x for r in range_filter(df, "x", lower=0).collect()]
    assert len(lower_only) == 4 and any(math.isnan(x) for x in lower_only)
    assert range_filter(df, "x").count() == 6


def test_dedup_by_key_keeps_first_row_nulls_last(spark):
    df = spark.createDataFrame(
        [("k", None, "z"), ("k", 2.0, "b"), ("k", 2.0, "a"), ("j", float("nan"), "a"),
         ("j", 5.0, "a"), (None, 1.0, "x"), (None, 0.0, "y")], "key string, v double, s string")
    got = {r.key: (r.v, r.s) for r in dedup_by_key(df, ["key"]).collect()}
    assert got == {"k": (2.0, "a"), "j": (5.0, "a"), None: (0.0, "y")}
    assert dedup_by_key(dedup_by_key(df, ["key"]), ["key"]).count() == 3


def test_dedup_rows_is_idempotent(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "a")], "a int, b string")
    once = dedup_rows(df)
    assert once.count() == 2 and dedup_rows(once).count() == 2


def test_rank_within_groups_matches_window(spark):
    random.seed(3)
    # One group holds most rows, as a hot key would.
    data = [("hot" if random.random() < 0.7 else f"g{random.randint(0, 9)}", i, random.randint(0, 50))
            for i in range(3000)] + [(None, 10_000 + i, i) for i in range(5)]
    df = spark.createDataFrame(data, "g string, id int, v int").repartition(7)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = {r.id: r.rank for r in rank_within_groups(df, ["g"], order).collect()}
    want = {r.id: r.rank for r in df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).collect()}
    assert got == want


def test_exact_quantiles_match_numpy(spark):
    random.seed(5)
    data = [(g, random.gauss(0, 1) if random.random() > 0.1 else None)
            for g in ("a", "b", "c") for _ in range(200 if g != "c" else 1)]
    df = spark.createDataFrame(data, "g string, v double")
    got = {(r.g, r.p): r.quantile for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    for g in ("a", "b", "c"):
        values = [v for k, v in data if k == g and v is not None]
        for p in (0.25, 0.5, 0.75):
            if values:
                assert math.isclose(got[(g, p)], float(np.percentile(values, p * 100)), rel_tol=1e-12)


def test_approx_quantiles_return_values_of_the_group(spark):
    data = [("small", Decimal(i)) for i in range(1, 15)] + [("big", Decimal(i % 997)) for i in range(5000)]
    df = spark.createDataFrame(data, "g string, v decimal(12,2)")
    got = {r.g: (r["count"], r.q) for r in approx_quantiles(df, ["g"], "v", [0.5, 0.9]).collect()}
    assert got["small"] == (14, [Decimal("7.00"), Decimal("13.00")])
    assert got["big"][0] == 5000


def test_exact_quantiles_large_group_with_ties_and_infinities(spark):
    random.seed(11)
    values = ([0.0] * 9000 + [float(random.randint(1, 50)) for _ in range(8000)]
              + [random.gauss(100, 30) for _ in range(2990)] + [float("inf")] * 10)
    random.shuffle(values)
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double").repartition(6)
    probs = [0.25, 0.5, 0.75, 0.999]
    got = {r.p: r.quantile for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    ordered = sorted(values)
    for p in probs:
        pos = p * (len(ordered) - 1)
        lo, hi = ordered[math.floor(pos)], ordered[math.ceil(pos)]
        want = lo if pos == math.floor(pos) else lo + (pos - math.floor(pos)) * (hi - lo)
        assert got[p] == want or math.isclose(got[p], want, rel_tol=1e-12), (p, got[p], want)


def test_approx_quantiles_keep_the_rank_bound_in_groups_of_any_size(spark):
    sizes = [1, 2, 3, 10, 57, 99, 100, 101, 400, 20_000]
    df = spark.createDataFrame([(n, i + 1) for n in sizes for i in range(n)], "n int, v int")
    probs = [0.0, 0.25, 0.5, 0.9, 0.99, 1.0]
    for row in approx_quantiles(df, ["n"], "v", probs).collect():
        for p, rank in zip(probs, row["q"], strict=True):
            nearest = min(max(math.floor(p * row["n"] + 0.5), 1), row["n"])
            assert abs(rank - nearest) <= 0.01 * row["n"], (row["n"], p, rank)


def test_density_of_equal_one_and_no_amounts(spark):
    from tillscope.plans.profiling import amount_density
    for values in ([], [5.0], [5.0] * 4):
        df = spark.createDataFrame([(v,) for v in values], "purchase_amount double")
        assert amount_density(df).collect() == []


def test_purchase_time_with_a_trailing_newline_is_unreadable(spark):
    from tillscope.functions.time import parse_timestamp_text
    df = spark.createDataFrame([("2017-01-01 10:00:00\n",), ("2017-01-01 10:00:00",)], "t string")
    assert [r[0] is None for r in df.select(parse_timestamp_text("t")).collect()] == [True, False]


def test_months_without_sales_in_growth_and_counts(spark):
    from tests.small import raw_sales
    from tillscope.plans import prepare, profiling, reports
    days = [("2017-01-05", 10), ("2017-02-05", 15), ("2017-05-05", 30)]
    raw = raw_sales(spark, [("k", 1, 1, "a", f"{d} 10:00:00", x, 1) for d, x in days])
    growth = reports.category_month_growth(prepare.clean_transactions(raw))
    assert sorted((r.month_start.month, r.prev_total, r.growth) for r in growth.collect()) == [
        (1, None, None), (2, 10, 0.5), (5, None, None)]
    counts = profiling.monthly_counts(raw)
    assert sorted((r.month_end.month, r.num_sales) for r in counts.collect()) == [
        (1, 1), (2, 1), (3, 0), (4, 0), (5, 1)]


def test_changes_of_a_merchant_without_a_key(spark):
    from tillscope.plans.merchants import merchant_history, upsert_merchants
    columns = "merchant_id string, merchant_name string, category string, city_id string, state_id int"
    merchants = spark.createDataFrame([(None, "old", "c", "1", 1)], columns)
    changes = spark.createDataFrame(
        [(i, "update", None, f"new{i}", "c", "1", 1) for i in (1, 2)],
        "change_seq long, op string, " + columns).withColumn(
            "updated_at", F.lit("2018-03-01 00:00:00").cast("timestamp_ntz"))
    assert [r.merchant_name for r in upsert_merchants(merchants, changes).collect()] == ["new2"]
    history = merchant_history(merchants, changes).collect()
    assert sorted((r.version, r.is_current) for r in history) == [(0, False), (1, False), (2, True)]


def test_time_grain_and_duplicate_rows(spark):
    from tests.small import EXAMPLE_SALES, raw_sales
    from tillscope.plans import prepare, reports
    raw = raw_sales(spark, EXAMPLE_SALES)
    assert prepare.clean_transactions(raw).count() == 8
    assert prepare.clean_transactions(raw, drop_duplicate_rows=True).count() == 7
    hours = [r.hour for r in reports.top_times(prepare.clean_transactions(raw), grain="hour").collect()]
    assert hours[:2] == ["1300", "0900"]


def test_describe_categorical_of_null_repeated_and_missing_values(spark):
    tables = {"t": spark.createDataFrame([("b", None, 1), ("a", None, 2), ("a", None, 2),
                                          ("b", None, 3), ("", None, 4), (None, None, 5)],
                                         "x string, y string, n int"),
              "none": spark.createDataFrame([], "x string")}
    found = {tuple(r)[:2]: tuple(r)[2:] for r in describe_categorical(tables).collect()}
    assert found == {("t", "x"): (5, 3, "a", 2), ("t", "y"): (0, 0, None, None),
                     ("none", "x"): (0, 0, None, None)}
