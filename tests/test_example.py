"""Reports on a small worked example, rows checked in order."""

from decimal import Decimal

import pytest

from tests.small import EXAMPLE_MERCHANTS, EXAMPLE_SALES, raw_merchants, raw_sales
from tillscope.plans import prepare, reports


@pytest.fixture(scope="module")
def tables(spark):
    sales = prepare.clean_transactions(raw_sales(spark, EXAMPLE_SALES))
    merchants = prepare.clean_merchants(raw_merchants(spark, EXAMPLE_MERCHANTS))
    return sales, merchants


def rows(df):
    return [tuple(r) for r in df.collect()]


def D(x):
    return Decimal(str(x)).quantize(Decimal("0.01"))


def test_clean_merchants_keep_first_row_by_other_columns(tables):
    _, merchants = tables
    got = {r.merchant_id: r.merchant_name for r in merchants.collect()}
    assert got == {"m1": "alpha", "m2": None, "m3": "alpha", "m4": "idle"}


def test_top_merchants(tables):
    sales, merchants = tables
    assert rows(reports.top_merchants(sales, merchants)) == [
        ("alpha", D(240), 3), ("m2", D(160), 2), ("m9", D(60), 2), (None, D(30), 1)]


def test_top_times(tables):
    sales, _ = tables
    assert rows(reports.top_times(sales)) == [
        ("1307", D(200), 2), ("0900", D(190), 2), ("2359", D(70), 1), ("1345", D(40), 1),
        (None, D(-10), 1)]


def test_monthly_sales_sort_as_text(tables):
    sales, _ = tables
    assert rows(reports.monthly_sales(sales)) == [
        (None, D(-10), 1), ("Apr 2017", D(100), 3), ("Feb 2017", D(160), 1),
        ("Jan 2017", D(240), 3)]


def test_popular_merchant_by_city(tables):
    sales, merchants = tables
    assert rows(reports.popular_merchant_by_city(sales, merchants)) == [
        ("10", "m9", "Unknown category", 2), ("2", "alpha", "a", 2)]


def test_top_times_by_category_keeps_null_category(tables):
    sales, _ = tables
    assert rows(reports.top_times_by_category(sales)) == [
        (None, "2359", D(70)), (None, None, D(-10)), ("a", "1307", D(200)), ("a", "1345", D(40)),
        ("b", "0900", D(190)), ("b", "1015", None)]


def test_installment_profit(tables):
    sales, _ = tables
    (s, gross, loss, net, ok), = rows(reports.installment_profit(sales))
    assert s == D(200) and gross == 50.0 and ok is True
    assert abs(loss - 22.9) < 1e-9 and abs(net - 27.1) < 1e-9


def test_installment_profit_on_empty_input(spark):
    empty = prepare.clean_transactions(raw_sales(spark, []))
    assert rows(reports.installment_profit(empty)) == [(D(0), 0.0, 0.0, 0.0, False)]
    assert rows(reports.top_merchants(empty, prepare.clean_merchants(raw_merchants(spark, [])))) == []


def test_state_city_rollup_has_overall_row_on_empty_input(spark):
    empty = prepare.clean_transactions(raw_sales(spark, []))
    assert rows(reports.state_city_rollup(empty)) == [("all", None, None, None, 0)]


def test_city_category_counts_add_up(tables):
    sales, _ = tables
    assert sum(r.num_sales for r in reports.city_category_counts(sales).collect()) == 8


def test_enriched_keeps_every_sale(tables):
    sales, merchants = tables
    assert reports.enriched_transactions(sales, merchants).count() == 8


def test_unknown_and_idle_merchants(tables):
    sales, merchants = tables
    unknown = {r.merchant_id: r.num_sales for r in reports.unknown_merchant_sales(sales, merchants).collect()}
    assert unknown == {"m9": 2, None: 1}
    idle = [r.merchant_id for r in reports.idle_merchants(merchants, sales).collect()]
    assert idle == ["m4"]


def test_shared_labels(tables):
    sales, merchants = tables
    assert rows(reports.shared_merchant_labels(sales, merchants)) == [("alpha", 2, 3, D(240))]


def test_merchant_rank_in_city_matches_window(tables):
    sales, merchants = tables
    got = {(r.city_id, r.merchant): r.rank for r in
           reports.merchant_rank_in_city(sales, merchants).collect()}
    assert got == {("2", "alpha"): 1, ("2", "m2"): 2, ("10", "m9"): 1, ("10", "alpha"): 2,
                   ("10", None): 3}
