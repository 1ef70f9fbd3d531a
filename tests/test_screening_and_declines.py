"""Catchments, declined sales and delivery screening against plain Python over whole tables."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tillscope import jobs
from tillscope.plans import prepare
from tillscope.streaming import screening


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(data_root, request):
    return f"{data_root}/{request.param}"


def test_city_catchment(spark, data_dir):
    sales = [r for r in jobs.sales(spark, data_dir).collect() if r.city_id not in (None, "-1")]
    visits = defaultdict(Counter)
    for r in sales:
        visits[r.card_id][r.city_id] += 1
    home = {card: min(seen, key=lambda c: (-seen[c], c)) for card, seen in visits.items()}
    count, cards, total = Counter(), defaultdict(set), Counter()
    for r in sales:
        pair = home[r.card_id], r.city_id
        count[pair] += 1
        cards[pair].add(r.card_id)
        total[pair] += r.purchase_amount or 0
    cities = Counter(r.city_id for r in sales)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.city_catchment(spark, data_dir).collect()}
    assert got == {p: (len(cards[p]), count[p], total[p], count[p] / cities[p[1]]) for p in count}


def test_declined_sale_outcomes(spark, data_dir):
    sales = [r for r in jobs.sales(spark, data_dir).collect()
             if r.purchase_amount and r.purchase_amount > 0 and r.merchant_id is not None
             and r.purchase_date]
    approved = defaultdict(list)
    for r in sales:
        if r.authorized_flag == "Y":
            approved[r.card_id].append(r)
    want = defaultdict(lambda: [0] * 7)
    for r in sales:
        if r.authorized_flag != "N":
            continue
        soon = [a for a in approved[r.card_id]
                if timedelta() <= a.purchase_date - r.purchase_date <= timedelta(hours=24)]
        outcome = (0 if any(a.merchant_id == r.merchant_id for a in soon) else
                   1 if r.category is not None and any(a.category == r.category for a in soon) else 2)
        row = want[r.merchant_id]
        row[0] += 1
        row[1 + outcome] += 1
        row[4] += r.purchase_amount
        if outcome:
            row[4 + outcome] += r.purchase_amount
    got = {r[0]: list(r)[1:] for r in jobs.declined_sale_outcomes(spark, data_dir).collect()}
    assert got == want
    assert sum(row[1] for row in want.values()) and sum(row[3] for row in want.values())


def test_screened_deliveries(spark, data_dir):
    def value(row, column):
        found = row[column]
        return found if column in screening.COMPARED or found is None else ""

    history = jobs.sales(spark, data_dir).collect()
    delivered = defaultdict(list)
    for r in prepare.clean_transactions(jobs.raw_new_transactions(spark, data_dir)).collect():
        delivered[r.batch_id, r.ingested_at].append(r)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.screen_deliveries(spark, data_dir).collect()}
    assert len(got) == len(delivered) * len(screening.CHECKED)
    usual = {c: Counter(value(r, c) for r in history) for c in screening.CHECKED}
    for delivery, rows in delivered.items():
        held = False
        for c in screening.CHECKED:
            here = Counter(value(r, c) for r in rows)
            nulls, usual_nulls = here[None] / len(rows), usual[c][None] / len(history)
            unseen = sum(n for v, n in here.items() if v is not None and not usual[c][v]) / len(rows)
            drift = sum(abs(here[v] / len(rows) - usual[c][v] / len(history))
                        for v in here.keys() | usual[c].keys()) / 2
            want = [nulls, usual_nulls, unseen, drift]
            found = got[(*delivery, c)]
            if c not in screening.COMPARED:
                assert found[2] is None and found[3] is None
                want, found, unseen = want[:2], (*found[:2], found[4]), 0
            assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(want, found))
            held |= nulls + unseen - usual_nulls > 0.1
        assert all(got[(*delivery, c)][4] == held for c in screening.CHECKED)


def test_monthly_restatements(spark, data_dir):
    def totals(rows):
        found = defaultdict(lambda: (0, 0))
        for r in rows:
            month = r.purchase_date and r.purchase_date.date().replace(day=1)
            n, amount = found[month]
            found[month] = n + 1, amount + (r.purchase_amount or 0)
        return found

    history = jobs.sales(spark, data_dir).collect()
    delivered = prepare.clean_transactions(jobs.raw_new_transactions(spark, data_dir)).collect()
    want, before, loaded = set(), defaultdict(lambda: (0, 0)), {}
    by_arrival = defaultdict(lambda: defaultdict(list))
    for r in delivered:
        by_arrival[r.ingested_at][r.batch_id].append(r)
    for known_at in [None, *sorted(by_arrival)]:
        loaded |= {b: totals(rows) for b, rows in by_arrival[known_at].items()} if known_at else {
            None: totals(history)}
        after = defaultdict(lambda: (0, 0))
        for months in loaded.values():
            for month, (n, amount) in months.items():
                after[month] = after[month][0] + n, after[month][1] + amount
        for month in before.keys() | after.keys():
            (n, amount), (was, old) = after[month], before[month]
            if (n, amount) != (was, old):
                want.add((month, known_at, n, amount, n - was, amount - old))
        before = after
    assert {tuple(r) for r in jobs.monthly_sales_restatements(spark, data_dir).collect()} == want


def test_held_rows_stay_apart(spark):
    rows = spark.createDataFrame([("B1", 1), ("B2", 1), ("B2", 2)], "batch_id string, ingested_at int")
    screened = rows.selectExpr("*", "batch_id = 'B2' and ingested_at = 2 held")
    passed, held = screening.split_deliveries(rows, screened)
    assert {tuple(r) for r in passed.collect()} == {("B1", 1), ("B2", 1)}
    assert [tuple(r) for r in held.collect()] == [("B2", 2)]
