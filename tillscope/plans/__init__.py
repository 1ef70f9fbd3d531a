"""The jobs of the library, as lazy DataFrame functions.

``prepare``    -- raw tables to the clean layer, quarantine and key conflicts.
``reports``    -- sales reports over the clean sales.
``advice``     -- the advice table and document for a new merchant.
``profiling``  -- whole-table profiles of the raw inputs.
``merchants``  -- merchant reference upkeep: upserts, history, as-of labels.
``sketches``   -- approximate answers for very large tables.
``modelling``  -- merchant segments and sales forecasts.
``pipeline``   -- one run from raw files to every output.

Each report also ships a DuckDB statement of what it returns, in a ``.sql``
file beside this package's modules, read with :func:`reference_sql`.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The DuckDB SQL stating what job ``name`` returns, over raw tables
    registered as views under their own names."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
