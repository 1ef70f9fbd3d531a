"""Delivery loading, versioned merchant upserts and streams (made-up rows)."""

import itertools
import os
from collections import Counter
from datetime import datetime

import pytest

from tests.small import EXAMPLE_MERCHANTS, EXAMPLE_SALES, raw_deliveries, raw_merchants, raw_sales
from tillscope.plans import merchants as upkeep
from tillscope.plans import prepare
from tillscope.sources import versioned
from tillscope.streaming import deliveries

T1, T2, T3 = datetime(2018, 3, 2, 2), datetime(2018, 3, 2, 9), datetime(2018, 3, 3, 2)

# Batch B1 arrives, then again the same day minus one row and with a
# corrected amount; B2 arrives the next day with a repeated row.
FIRST = [("c1", "M1", "2018-03-01 10:00:00", 5.0, "B1", T1),
         ("c2", "M2", "2018-03-01 11:00:00", 7.0, "B1", T1),
         ("c3", "M2", "2018-01-15 11:00:00", 9.0, "B1", T1)]
AGAIN = [("c1", "M1", "2018-03-01 10:00:00", 6.0, "B1", T2),
         ("c3", "M2", "2018-01-15 11:00:00", 9.0, "B1", T2)]
NEXT = [("c4", " m1 ", "2018-03-02 12:00:00", 1.0, "B2", T3),
        ("c4", " m1 ", "2018-03-02 12:00:00", 1.0, "B2", T3)]


def table_rows(spark, table):
    return Counter(tuple(r) for r in deliveries.read_sale_table(spark, table).collect())


def fresh_table(spark, path):
    history = prepare.clean_transactions(raw_sales(spark, EXAMPLE_SALES))
    prepare.start_sale_table(spark, path, history)
    return path


@pytest.fixture(scope="module")
def expected(spark, tmp_path_factory):
    table = fresh_table(spark, str(tmp_path_factory.mktemp("all") / "t"))
    deliveries.load_deliveries(spark, table, raw_deliveries(spark, FIRST + AGAIN + NEXT))
    return table_rows(spark, table)


def test_all_at_once_keeps_latest_delivery(expected):
    batches = Counter((r[12], r[13]) for r in expected.elements())
    assert batches == Counter({(None, None): 8, ("B1", T2): 2, ("B2", T3): 2})
    amounts = sorted(float(r[11]) for r in expected.elements() if r[12] == "B1")
    assert amounts == [6.0, 9.0]


@pytest.mark.parametrize("order", list(itertools.permutations([0, 1, 2])))
def test_any_order_and_reruns_give_the_same_rows(spark, tmp_path, expected, order):
    table = fresh_table(spark, str(tmp_path / "t"))
    parts = [FIRST, AGAIN, NEXT]
    for i in order:
        deliveries.load_deliveries(spark, table, raw_deliveries(spark, parts[i]))
    deliveries.load_deliveries(spark, table, raw_deliveries(spark, parts[order[0]]))
    assert table_rows(spark, table) == expected


def test_history_is_written_without_sorting_it_by_batch(spark, tmp_path, monkeypatch):
    key, commit, writers = "spark.sql.maxConcurrentOutputFileWriters", versioned.commit_version, []

    def observed(*args):
        writers.append(int(spark.conf.get(key)))  # with none, Spark sorts before it writes
        return commit(*args)

    before = spark.conf.get(key)
    monkeypatch.setattr(versioned, "commit_version", observed)
    table = fresh_table(spark, str(tmp_path / "t"))
    assert writers == [1] and spark.conf.get(key) == before
    assert sum(table_rows(spark, table).values()) == len(EXAMPLE_SALES)


def test_a_batch_spread_over_many_tasks_is_gathered_before_it_is_written(spark, tmp_path):
    table = fresh_table(spark, str(tmp_path / "t"))
    rows = [(f"c{i}", "M1", "2018-03-01 10:00:00", 5.0, f"B{i % 2}", T1) for i in range(40)]
    deliveries.load_deliveries(spark, table, raw_deliveries(spark, rows).repartition(4))
    folder = versioned.current_path(spark, table)
    files = [[f for f in os.listdir(f"{folder}/batch_id=B{i}") if f.endswith(".parquet")]
             for i in range(2)]
    assert [len(f) for f in files] == [1, 1]
    assert sum(table_rows(spark, table).values()) == len(EXAMPLE_SALES) + 40


def test_upsert_rerun_changes_nothing(spark, tmp_path):
    root = str(tmp_path / "merchants")
    base = prepare.clean_merchants(raw_merchants(spark, EXAMPLE_MERCHANTS))
    versioned.create(spark, root, base)
    changes = upkeep.clean_changes(spark.createDataFrame(
        [(1, " M4 ", "delete", None, None, None, None, datetime(2018, 3, 1)),
         (2, "M5", "insert", " New ", "x", 3, 4, datetime(2018, 3, 2)),
         (3, "M2", "update", "Named", None, 1, 1, datetime(2018, 3, 3)),
         (3, "M2", "update", "Named", None, 1, 1, datetime(2018, 3, 3))],
        "change_seq long, merchant_id string, op string, merchant_name string, category string, "
        "city_id int, state_id int, updated_at timestamp_ntz"))
    for _ in range(2):
        merged = upkeep.upsert_merchants(versioned.read_current(spark, root), changes)
        versioned.commit_version(spark, root, merged)
    got = {r.merchant_id: r.merchant_name for r in versioned.read_current(spark, root).collect()}
    assert got == {"m1": "alpha", "m2": "named", "m3": "alpha", "m5": "new"}
    assert versioned.current_version(spark, root) == 2


def _stage(spark, landing, name, rows, stamp):
    path = os.path.join(landing, name)
    raw_deliveries(spark, rows).coalesce(1).write.parquet(path + ".tmp")
    part = [f for f in os.listdir(path + ".tmp") if f.endswith(".parquet")][0]
    os.replace(os.path.join(path + ".tmp", part), path + ".parquet")
    os.utime(path + ".parquet", (stamp, stamp))


def test_names_as_of_the_purchase(spark):
    # Made-up changes: two at one instant, then a delete.
    noon = datetime(2018, 3, 10, 12)
    changes = spark.createDataFrame(
        [("m1", 1, "update", "first", noon), ("m1", 2, "update", "second", noon),
         ("m1", 3, "delete", None, datetime(2018, 5, 1))],
        "merchant_id string, change_seq long, op string, merchant_name string, "
        "updated_at timestamp_ntz")
    merchants = spark.createDataFrame([("m1", "base"), (None, "nobody")],
                                      "merchant_id string, merchant_name string")
    dates = {"before": datetime(2018, 3, 10, 11, 59), "at": noon, "month later": datetime(2018, 4, 20),
             "deleted": datetime(2018, 6, 1), "undated": None, "far": datetime(9999, 12, 31)}
    sales = spark.createDataFrame(
        [("B1", card, "m1", date, 1.0) for card, date in dates.items()]
        + [("B1", "no key", None, noon, 1.0)],
        "batch_id string, card_id string, merchant_id string, purchase_date timestamp_ntz, "
        "purchase_amount double")
    got = {r.card_id: (r.change_seq, r.merchant_name)
           for r in upkeep.label_as_of(sales, merchants, changes).collect()}
    assert got == {"before": (None, "base"), "at": (2, "second"), "month later": (2, "second"),
                   "deleted": (3, None), "undated": (None, "base"), "far": (3, None),
                   "no key": (None, None)}
