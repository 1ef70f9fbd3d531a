"""Reusable ``DataFrame -> DataFrame`` building blocks.

Each operator is lazy: it only adds to the logical plan, so Catalyst can push
filters and column pruning into the scans and fuse projections.
"""

from tillscope.operators.aggregate import sales_totals
from tillscope.operators.cleaning import (
    cast_columns,
    dedup_by_key,
    dedup_rows,
    fill_nulls,
    normalize_strings,
    range_filter,
)
from tillscope.operators.ranking import rank_within_groups, top_n, top_n_per_group

__all__ = [
    "cast_columns",
    "dedup_by_key",
    "dedup_rows",
    "fill_nulls",
    "normalize_strings",
    "range_filter",
    "rank_within_groups",
    "sales_totals",
    "top_n",
    "top_n_per_group",
]
