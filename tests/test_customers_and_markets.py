"""Baskets, cohorts, market gaps, repaired categories, receivables and redeliveries."""

import itertools
import math
import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.small import raw_deliveries, raw_merchants, raw_sales
from tillscope import jobs
from tillscope.plans import markets, prepare, reports
from tillscope.plans.categories import repair_categories
from tillscope.sources.tables import MERCHANTS_SCHEMA
from tillscope.streaming import redeliveries

SALE = "card_id string, purchase_date timestamp_ntz, category string, purchase_amount decimal(12,2)"


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return f"{data_root}/sf0.01"


def plain_rules(sales, min_support):
    """Every set of every basket counted, without pruning."""
    baskets = {}
    for card, at, category, _ in sales:
        if at and category:
            baskets.setdefault((card, at.date()), set()).add(category)
    counts = Counter(c for b in baskets.values() for size in range(1, len(b) + 1)
                     for c in itertools.combinations(sorted(b), size))
    n = len(baskets)
    return sorted((tuple(x for x in items if x != last), last, k, k / n,
                   k / counts[tuple(x for x in items if x != last)],
                   k / counts[tuple(x for x in items if x != last)] / (counts[last,] / n))
                  for items, k in counts.items() if k >= min_support * n and len(items) > 1
                  for last in items)


def test_market_gaps(spark, sf_dir):
    raw = raw_sales(spark, [("m1", 1, 1, "a", None, 30, 1), ("m2", 1, 1, "b", None, 10, 1),
                            (None, 2, 1, "a", None, 60, 1), ("m1", 2, 1, "a", None, None, 1),
                            ("m1", -1, 1, "a", None, 99, 1), ("m1", 1, 1, " ", None, 99, 1)])
    got = {(r.city_id, r.category): tuple(r)[2:]
           for r in markets.market_gaps(prepare.clean_transactions(raw)).collect()}
    assert got == {("1", "a"): (1, 30, 36.0, 6.0), ("1", "b"): (1, 10, 4.0, -6.0),
                   ("2", "a"): (1, 60, 54.0, -6.0), ("2", "b"): (0, 0, 6.0, 6.0)}
    nothing = markets.market_gaps(prepare.clean_transactions(
        raw_sales(spark, [("m1", 1, 1, "a", None, None, 1)]))).collect()
    assert [tuple(r) for r in nothing] == [("1", "a", 1, 0, None, None)]

    rows = jobs.market_gaps(spark, sf_dir).collect()
    assert len(rows) == len({r.city_id for r in rows}) * len({r.category for r in rows})
    for city in {r.city_id for r in rows}:
        here = [r for r in rows if r.city_id == city]
        assert abs(sum(r.gap for r in here)) < 1e-9 * sum(abs(r.expected_sales) for r in here) + 1e-6


def test_operator_market_shares(spark, sf_dir):
    # m1 and m3 are linked through a repeated row of m2; m5's null group links nothing.
    groups = [("m3", 7), (" M2 ", 7), ("m2", 8), ("m2", 8), ("m1", 8), ("m4", None), ("m5", None),
              (None, 7), (None, 9), ("m6", 9)]
    listed = spark.createDataFrame([(key, group, *[None] * 10) for key, group in groups],
                                   MERCHANTS_SCHEMA)
    sold = [("m3", 1, "a"), ("M2", 1, "a"), ("m4", 1, "a"), ("m4", 1, "a"), ("m5", 1, "a"),
            ("m9", 2, "a"), ("m6", 2, "a"), (None, 2, "a"), ("m1", -1, "a"), ("m1", None, "a"),
            ("m1", 1, " "), ("m1", 3, None)]
    sales = prepare.clean_transactions(raw_sales(
        spark, [(key, city, 1, category, None, 1, 1) for key, city, category in sold]))
    got = markets.operator_market_shares(sales, listed).collect()
    assert sorted(map(tuple, got)) == [("1", "a", 4, 3, 5, "m1", 0.4, 9 / 25),
                                       ("2", "a", 2, 2, 2, "m6", 0.5, 0.5)]
    alone = markets.operator_market_shares(sales, listed.limit(0)).collect()
    assert sorted(map(tuple, alone))[0] == ("1", "a", 4, 4, 5, "m4", 0.4, 7 / 25)

    for r in jobs.operator_market_shares(spark, sf_dir).collect():
        assert 1 / r.num_operators <= r.concentration + 1e-12
        assert r.concentration <= r.leader_share + 1e-12
        assert r.num_operators <= r.num_merchants <= r.num_sales


def test_repaired_categories(spark, sf_dir):
    # Made-up spellings: a tab, a no-break space and a combining accent.
    merchants = prepare.clean_merchants(raw_merchants(spark, [("m1", "x", 1, 1)])).drop(
        "category").selectExpr("*", "'\tCafé' category")
    sales = prepare.clean_transactions(raw_sales(spark, [
        (key, 1, 1, category, None, 1, 1) for key, category in
        [("m1", None), ("m2", "B "), ("m2", "\tb"), ("m2", "a"), ("m2", None), ("m2", "\t "),
         ("m3", "z"), ("m3", "\ty"), ("m3", None), (None, None), (None, "CAFÉ"), ("m9", "")]]))
    got = Counter((r.merchant_id, r.category, r.category_source)
                  for r in repair_categories(sales, merchants).collect())
    assert got == Counter({
        ("m1", "café", "merchant_list"): 1, ("m2", "b", "sale"): 2, ("m2", "a", "sale"): 1,
        ("m2", "b", "merchant_sales"): 2, ("m3", "z", "sale"): 1, ("m3", "y", "sale"): 1,
        ("m3", "y", "merchant_sales"): 1, (None, None, "none"): 1, (None, "café", "sale"): 1,
        ("m9", None, "none"): 1})

    before, after = jobs.sales(spark, sf_dir), jobs.repair_categories(spark, sf_dir)
    others = [c for c in before.columns if c != "category"]
    assert before.select(others).exceptAll(after.select(others)).isEmpty()
    assert before.count() == after.count()


def test_receivables_add_up_to_the_instalment_profit(spark, sf_dir):
    sales = prepare.clean_transactions(raw_sales(spark, [
        ("m", 1, 1, "a", "2017-12-05 10:00:00", 90, 3), ("m", 1, 1, "a", None, -8, 2),
        ("m", 1, 1, "a", "2017-12-05 10:00:00", None, 5),
        ("m", 1, 1, "a", "2017-12-05 10:00:00", 7, 1)]))
    got = {r.due_month: (r.num_parts, r.due_amount, round(r.expected_amount, 9))
           for r in reports.installment_receivables(sales).collect()}
    assert got == {date(2017, 12, 1): (1, 30.0, 30.0), date(2018, 1, 1): (1, 30.0, 26.565),
                   date(2018, 2, 1): (1, 30.0, 23.13), None: (2, -8.0, -7.084)}

    due = jobs.installment_receivables(spark, sf_dir).collect()
    profit = jobs.installment_profit(spark, sf_dir).first()
    assert math.isclose(sum(r.due_amount for r in due), profit.installment_sales, rel_tol=1e-9)
    assert math.isclose(sum(r.due_amount - r.expected_amount for r in due), profit.expected_loss,
                        rel_tol=1e-9)


def test_redeliveries_are_compared_as_multisets(spark, sf_dir):
    first, second, third = (datetime(2018, 3, 2, hour) for hour in (2, 9, 12))
    sale = ("c1", "m1", "2018-03-01 10:00:00", 5)
    no_date = ("c2", None, None, 7)
    rows = ([(*sale, "B1", first)] * 3 + [(*no_date, "B1", first)]
            + [(*sale, "B1", second), (*no_date, "B1", second), ("c2", None, None, 8, "B1", second)]
            + [(*sale, "B1", third), (*no_date, "B1", third), ("c2", None, None, 8, "B1", third)]
            + [(*sale, "B2", first)])
    compared = redeliveries.compare_redeliveries(raw_deliveries(spark, rows))
    assert sorted(map(tuple, redeliveries.redelivery_audit(compared).collect())) == [
        ("B1", second, first, 4, 3, 2, 1, Decimal(-2)), ("B1", third, second, 3, 3, 0, 0, 0)]
    changed = Counter((r.ingested_at, r.card_id, r.purchase_amount, r.change)
                      for r in redeliveries.changed_sales(compared).collect())
    assert changed == {(second, "c1", 5, "dropped"): 2, (second, "c2", 8, "added"): 1}

    for r in jobs.redelivery_audit(spark, sf_dir).collect():
        assert r.rows_after == r.rows_before - r.rows_dropped + r.rows_added
