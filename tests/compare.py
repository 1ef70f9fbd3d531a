"""Comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import duckdb

RAW_TABLES = ("merchants", "historical_transactions", "new_transactions",
              "merchant_updates", "data_dictionary")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _key(v):
    """A sort key that puts every value type in a fixed order."""
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, Decimal)):
        return (2, float(v))
    if isinstance(v, float):
        return (2, float("inf") if math.isnan(v) else round(v, 6))
    if isinstance(v, datetime):
        return (3, v.isoformat())
    if isinstance(v, date):
        return (3, v.isoformat())
    return (4, str(v))


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(str(a)) == Decimal(str(b))
    return a == b


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False, rel: float = 1e-9,
                     context: str = "") -> None:
    got = [tuple(r) for r in spark_rows]
    want = [tuple(r) for r in duck_rows]
    assert len(got) == len(want), f"{context}: {len(got)} rows, expected {len(want)}"
    if not ordered:
        got = sorted(got, key=lambda r: [_key(v) for v in r])
        want = sorted(want, key=lambda r: [_key(v) for v in r])
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"{context}: row {i} width {len(g)} != {len(w)}"
        ok = all(_same(a, b, rel) for a, b in zip(g, w))
        assert ok, f"{context}: row {i} differs:\n  spark  {g}\n  duckdb {w}"
