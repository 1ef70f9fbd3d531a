"""Every job with a DuckDB statement returns the same rows as DuckDB."""

import pytest

from tests.compare import assert_same_rows, duck_connection
from tillscope import jobs
from tillscope.plans import reference_sql, reference_sql_names

# Jobs whose contract fixes the row order.
ORDERED = {
    "top_merchants", "avg_sale_by_merchant_state", "top_times_by_category",
    "popular_merchant_by_city", "city_category_counts", "top_cities", "top_categories",
    "monthly_sales", "monthly_sales_chronological", "top_times", "top_clock_hours",
}

# Floating-point results computed in a different order by the two engines.
LOOSE = {"amount_density": 1e-6, "merchant_correlation": 1e-6, "describe_numeric": 1e-6,
         "monthly_sales_spikes": 1e-9}

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    got = getattr(jobs, name)(spark, data_dir).collect()
    want = duck_connection(data_dir).execute(reference_sql(name)).fetchall()
    assert_same_rows(got, want, ordered=name in ORDERED, rel=LOOSE.get(name, 1e-9),
                     context=f"{name}@{scale}")
