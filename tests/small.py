"""Small made-up raw tables for unit tests."""

from decimal import Decimal

from tillscope.sources.tables import MERCHANTS_SCHEMA, NEW_TRANSACTIONS_SCHEMA, TRANSACTIONS_SCHEMA


def raw_merchants(spark, rows):
    """Rows of (merchant_id, merchant_name, city_id, state_id); other columns null."""
    full = [(k, None, n, None, c, s, None, None, None, None, None, None) for k, n, c, s in rows]
    return spark.createDataFrame(full, MERCHANTS_SCHEMA)


def raw_sales(spark, rows):
    """Rows of (merchant_id, city_id, state_id, category, purchase_date, amount, installments)."""
    full = [("C_1", "Y", k, c, s, cat, 1, 1, inst, 0, d,
             None if a is None else Decimal(str(a)).quantize(Decimal("0.01")))
            for k, c, s, cat, d, a, inst in rows]
    return spark.createDataFrame(full, TRANSACTIONS_SCHEMA)


def raw_deliveries(spark, rows):
    """Rows of (card_id, merchant_id, purchase_date, amount, batch_id, ingested_at)."""
    full = [(card, "Y", k, 1, 1, "x", 1, 1, 0, 0, d, Decimal(str(a)).quantize(Decimal("0.01")),
             b, t) for card, k, d, a, b, t in rows]
    return spark.createDataFrame(full, NEW_TRANSACTIONS_SCHEMA)


# A worked example (made up): repeated and padded keys, a null name, two ids
# sharing a name, an unknown merchant, null keys, dates and amounts.
EXAMPLE_MERCHANTS = [
    ("M1", " Alpha ", 99, 9),
    (" m1 ", "Zulu", 99, 9),
    ("M2", None, 99, 9),
    ("M3", "ALPHA", 98, 8),
    ("M4", "Idle", 97, 7),
]
EXAMPLE_SALES = [
    ("M1", 2, 1, "A", "2017-01-05 13:07:00", 100.00, 1),
    ("M1", 2, 1, "A", "2017-01-05 13:07:00", 100.00, 1),
    (" m3 ", 10, 1, " a ", "2017-01-20 13:45:00", 40.00, 3),
    ("M2", 2, 1, "B", "2017-02-01 09:00:00", 160.00, 2),
    ("M9", 10, 2, None, "2017-04-30 23:59:59", 70.00, None),
    (None, 10, 2, "B", "2017-04-02 09:00:30", 30.00, 0),
    ("M2", 2, 1, "B", "2017-04-03 10:15:00", None, 6),
    ("M9", 10, 2, None, None, -10.00, -1),
]
