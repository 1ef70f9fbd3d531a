"""Physical plans: built-in expressions only, pruned scans, no needless joins."""

import inspect

import pytest

from tillscope import jobs
from tillscope.plans import reports
from tillscope.plans.advice import advice_report

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


@pytest.fixture
def plan(capsys):
    def explain(df, mode: str = "formatted") -> str:
        capsys.readouterr()
        df.explain(mode=mode)
        return capsys.readouterr().out
    return explain


def lazy_report(spark, data_dir, name):
    """The report as a lazy plan (the job itself returns written rows)."""
    fn = getattr(reports, name)
    if "merchants" in inspect.signature(fn).parameters:
        return fn(jobs.sales(spark, data_dir), jobs.merchants(spark, data_dir))
    return fn(jobs.sales(spark, data_dir))


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("name", ["top_merchants", "avg_sale_by_merchant_state", "top_times",
                                  "monthly_sales", "popular_merchant_by_city", "amount_density",
                                  "describe_categorical", "merchant_correlation", "advice_report"])
def test_no_python_in_plans(spark, data_dir, name, plan):
    if name == "advice_report":
        df = advice_report(jobs.sales(spark, data_dir))
    elif hasattr(reports, name):
        df = lazy_report(spark, data_dir, name)
    else:
        df = getattr(jobs, name)(spark, data_dir)
    text = plan(df)
    assert not any(node in text for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, data_dir, plan):
    text = plan(lazy_report(spark, data_dir, "top_cities"))
    assert "ReadSchema: struct<city_id:int,purchase_amount:decimal(12,2)>" in text


def test_filter_reaches_the_scan(spark, data_dir, plan):
    text = plan(jobs.installment_profit(spark, data_dir))
    assert "PushedFilters: [IsNotNull(installments), GreaterThan(installments,1)]" in text


def test_city_category_counts_has_no_join(spark, data_dir, plan):
    assert "Join" not in plan(lazy_report(spark, data_dir, "city_category_counts"))


def test_describe_categorical_does_not_sort_all_distinct_values(spark, data_dir, plan):
    text = plan(jobs.describe_categorical(spark, data_dir), "simple")
    assert "SortAggregate(key=[]" in text and "Sort [" not in text


def test_merchant_join_happens_after_aggregation(spark, data_dir, plan):
    text = plan(lazy_report(spark, data_dir, "top_merchants"), "extended")
    optimized = text[text.index("== Optimized Logical Plan =="):text.index("== Physical Plan ==")]
    join_at = optimized.index("Join LeftOuter")
    # The sales side of the join is already aggregated per merchant key.
    assert "Aggregate [merchant_id" in optimized[join_at:]


def test_enriched_join_salts_hot_keys(spark, data_dir, plan):
    text = plan(reports.enriched_transactions(jobs.sales(spark, data_dir),
                                              jobs.merchants(spark, data_dir)), "simple")
    assert "xxhash64" in text and "BroadcastExchange" in text


def test_advice_sections_scan_the_sales_once(spark, data_dir, plan):
    from tillscope.plans.advice import advice_sections
    text = plan(advice_sections(jobs.sales(spark, data_dir)), "simple")
    assert text.count("Expand") == 1
    assert text.count("historical_transactions") == 1
