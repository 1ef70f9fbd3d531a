"""The full run and the readers, on small made-up files."""

import os

import pytest

from tests.small import EXAMPLE_MERCHANTS, EXAMPLE_SALES, raw_merchants, raw_sales
from tillscope.plans.pipeline import MissingColumns, run_all_reports
from tillscope.sources.tables import read_merchants


@pytest.fixture
def raw_files(spark, tmp_path):
    merchants = str(tmp_path / "merchants.parquet")
    sales = str(tmp_path / "historical_transactions.parquet")
    raw_merchants(spark, EXAMPLE_MERCHANTS).write.parquet(merchants)
    raw_sales(spark, EXAMPLE_SALES).write.parquet(sales)
    return merchants, sales


def test_run_writes_every_output_and_reruns_the_same(spark, raw_files, tmp_path):
    out = str(tmp_path / "run")
    first = {r.output: r.rows for r in run_all_reports(spark, *raw_files, out).collect()}
    assert list(first) == [
        "prepare_merchants", "prepare_transactions", "top_merchants",
        "avg_sale_by_merchant_state", "top_times_by_category", "popular_merchant_by_city",
        "city_category_counts", "top_cities", "top_categories", "monthly_sales", "top_times",
        "installment_profit", "advice_report"]
    assert first["prepare_merchants"] == 4 and first["prepare_transactions"] == 8
    assert first["top_merchants"] == 4 and first["installment_profit"] == 1
    with open(os.path.join(out, "reports", "top_cities.csv")) as f:
        assert f.read() == "city_id,total_sales,num_sales\n2,360.00,4\n10,130.00,4\n"
    with open(os.path.join(out, "reports", "advice.md")) as f:
        document = f.read()
    assert document.startswith("# Advice for a new merchant")
    assert "Accepting installments is profitable" in document
    second = {r.output: r.rows for r in run_all_reports(spark, *raw_files, out).collect()}
    assert second == first


def test_run_stops_before_cleaning_when_a_column_is_missing(spark, raw_files, tmp_path):
    merchants, sales = raw_files
    broken = str(tmp_path / "broken.parquet")
    spark.read.parquet(sales).drop("purchase_amount").write.parquet(broken)
    out = str(tmp_path / "run")
    with pytest.raises(MissingColumns):
        run_all_reports(spark, merchants, broken, out)
    assert not os.path.exists(out)


def test_csv_merchants_keep_padding_and_declared_types(spark, tmp_path):
    path = str(tmp_path / "merchants.csv")
    with open(path, "w") as f:
        # Made-up merchant rows with stray spaces and an empty name.
        f.write("merchant_id,merchant_group_id,merchant_name,category,city_id,state_id,"
                "numerical_1,numerical_2,avg_sales_lag3,avg_purchases_lag3,"
                "active_months_lag12,most_recent_sales_range\n")
        f.write(" M_ID_a ,7, Quick Deli ,Food,3,4,0.5,NaN,1.0,1.1,12,A\n")
        f.write("M_ID_b,8,,Fuel,-1,-1,,,,,,E\n")
    df = read_merchants(spark, path)
    assert [f.dataType.simpleString() for f in df.schema.fields][:6] == [
        "string", "bigint", "string", "string", "int", "int"]
    rows = df.orderBy("merchant_group_id").collect()
    assert rows[0].merchant_id == " M_ID_a " and rows[0].merchant_name == " Quick Deli "
    assert rows[1].city_id == -1


def test_schema_check_statuses(spark):
    from tillscope.plans.profiling import schema_check
    # Made-up dictionary and table: one column ok, one with another type, one
    # missing, one undocumented, and columns inherited by a second table.
    dictionary = spark.createDataFrame(
        [("t", "a", "STRING", "x"), ("t", "b", "int", "y"), ("t", "gone", "int", "z"),
         ("t", "a", "STRING", "x")],
        "table_name string, column_name string, data_type string, description string")
    t = spark.createDataFrame([("1", 2.0, 3)], "a string, b double, extra int")
    child = spark.createDataFrame([("1", 2)], "a string, b int")
    got = {(r.table_name, r.column_name): (r.expected_type, r.actual_type, r.status)
           for r in schema_check({"t": t, "u": child}, dictionary, inherits={"u": "t"}).collect()}
    assert got == {
        ("t", "a"): ("STRING", "string", "ok"),
        ("t", "b"): ("int", "double", "type_mismatch"),
        ("t", "gone"): ("int", None, "missing"),
        ("t", "extra"): (None, "int", "undocumented"),
        ("u", "a"): ("STRING", "string", "ok"),
        ("u", "b"): ("int", "int", "ok"),
        ("u", "gone"): ("int", None, "missing"),
    }


def test_schema_check_on_the_tables(spark, data_root):
    from tillscope import jobs
    statuses = {r.status for r in jobs.schema_check(spark, f"{data_root}/sf0.01").collect()}
    assert statuses == {"ok"}


def test_prepare_reruns_give_the_same_tables(spark, raw_files, tmp_path):
    from collections import Counter

    from tillscope.plans import prepare
    merchants, sales = raw_files
    out_m, out_s = str(tmp_path / "m"), str(tmp_path / "s")
    first = (Counter(map(tuple, prepare.prepare_merchants(spark, merchants, out_m).collect())),
             Counter(map(tuple, prepare.prepare_transactions(spark, sales, out_s).collect())))
    second = (Counter(map(tuple, prepare.prepare_merchants(spark, merchants, out_m).collect())),
              Counter(map(tuple, prepare.prepare_transactions(spark, sales, out_s).collect())))
    assert first == second
    assert sum(first[1].values()) == 8 and sum(first[0].values()) == 4


def test_quarantine_reasons_and_counts(spark):
    from tests.small import EXAMPLE_SALES, raw_sales
    from tillscope.plans import prepare
    rows = prepare.quarantine_rows(raw_sales(spark, EXAMPLE_SALES + [
        # Made-up faulty rows: blank key with an impossible date, day-first text.
        ("  ", 1, 1, "x", "2017-02-30 12:00:00", 1.0, 1),
        ("M1", 1, 1, "x", "31/12/2017 10:15", None, 1)]))
    counts = {r.reason: r.num_rows for r in prepare.quarantine_counts(rows).collect()}
    assert counts == {"no_merchant": 2, "bad_date": 3, "no_amount": 2}
    raw_text = {r.purchase_date for r in rows.where("reason = 'bad_date'").collect()}
    assert raw_text == {None, "2017-02-30 12:00:00", "31/12/2017 10:15"}
