"""Approximate jobs stay within their stated error bounds.

Exact answers come from DuckDB over the same raw tables.
"""

import math

import pytest
from pyspark.sql import functions as F

from tests.compare import duck_connection
from tillscope import jobs

CLEAN_SALES = """
WITH sales AS (
    SELECT card_id, lower(trim(merchant_id, ' ')) AS merchant_id,
           lower(trim(category, ' ')) AS category, purchase_amount
    FROM historical_transactions
)
"""


def allowed_rank_error(target: float, n: int) -> float:
    """1% of the count, or the distance to the nearest rank where no rank
    lies that close (small groups)."""
    nearest = min(abs(r - target) for r in (max(1, math.floor(target)), min(n, math.ceil(target))))
    return max(0.01 * n, nearest) + 1e-9


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_cards_estimate(spark, data_dir):
    got = {r.merchant: (r.num_sales, r.est_cards)
           for r in jobs.approx_distinct_cards_by_merchant(spark, data_dir).collect()}
    labelled = jobs.sales(spark, data_dir).join(
        jobs.merchants(spark, data_dir).select("merchant_id", "merchant_name"),
        "merchant_id", "left").selectExpr(
        "coalesce(merchant_name, merchant_id) AS merchant", "card_id")
    truth = {r.merchant: (r.n, r.cards) for r in labelled.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("card_id").alias("cards")).collect()}
    assert set(got) == set(truth)
    within_10 = 0
    for label, (n, est) in got.items():
        true_n, cards = truth[label]
        assert n == true_n
        if cards < 100:
            assert est == cards, (label, est, cards)
        assert abs(est - cards) <= 0.25 * cards, (label, est, cards)
        within_10 += abs(est - cards) <= 0.10 * cards
    assert within_10 >= 0.95 * len(got)


def test_quantile_ranks(spark, data_dir):
    con = duck_connection(data_dir)
    rows = jobs.approx_amount_quantiles_by_category(spark, data_dir).collect()
    for r in rows:
        amounts = [a for (a,) in con.execute(
            CLEAN_SALES + "SELECT purchase_amount FROM sales WHERE purchase_amount IS NOT NULL "
            "AND coalesce(category, 'Unknown category') = ? ORDER BY 1", [r.category]).fetchall()]
        n = len(amounts)
        assert r.num_sales == n
        for p, q in ((50, r.p50), (90, r.p90), (99, r.p99)):
            positions = [i + 1 for i, a in enumerate(amounts) if a == q]
            assert positions, (r.category, p, q)
            target = p / 100 * n
            best = min(abs(pos - target) for pos in positions)
            assert best <= allowed_rank_error(target, n), (r.category, p, q, best, n)


def test_heavy_hitters(spark, data_dir):
    con = duck_connection(data_dir)
    exact = dict(con.execute(CLEAN_SALES + "SELECT merchant_id, count(*) FROM sales GROUP BY 1").fetchall())
    total = sum(exact.values())
    got = {r.merchant_id: r.est_sales for r in jobs.approx_top_merchants_by_count(spark, data_dir).collect()}
    for key, n in exact.items():
        if n >= 0.01 * total:
            assert key in got
        if n < 0.009 * total:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001 * total


def test_describe_numeric_approx_ranks(spark, data_dir):
    con = duck_connection(data_dir)
    exact = {(r.table_name, r.column_name): r for r in jobs.describe_numeric(spark, data_dir).collect()}
    for r in jobs.describe_numeric_approx(spark, data_dir).collect():
        e = exact[(r.table_name, r.column_name)]
        assert r["count"] == e["count"] and r.min == e.min and r.max == e.max
        if r["count"] == 0:
            assert r.q50 is None
            continue
        assert math.isclose(r.mean, e.mean, rel_tol=1e-9) or (math.isnan(r.mean) and math.isnan(e.mean))
        values = sorted(v for (v,) in con.execute(
            f"SELECT CAST({r.column_name} AS DOUBLE) FROM {r.table_name} "
            f"WHERE {r.column_name} IS NOT NULL AND NOT isnan(CAST({r.column_name} AS DOUBLE))").fetchall())
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            positions = [i + 1 for i, v in enumerate(values) if v == q]
            assert positions, (r.column_name, p, q)
            assert min(abs(pos - p * r["count"]) for pos in positions) <= allowed_rank_error(
                p * r["count"], r["count"])
