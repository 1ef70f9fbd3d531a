"""Display labels used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillscope.functions.text import as_column

# Label shown for a sale without a category.
UNKNOWN_CATEGORY = "Unknown category"


def merchant_label(name: Column | str = "merchant_name",
                   key: Column | str = "merchant_id") -> Column:
    """The merchant's name, or its key when the name is null.

    Only null falls back: an empty name stays empty. Null when both are null.
    """
    return F.coalesce(as_column(name), as_column(key).cast("string"))


def category_label(col: Column | str = "category",
                   label: str = UNKNOWN_CATEGORY) -> Column:
    """The category, with null (only null, not '') shown as ``label``."""
    return F.coalesce(as_column(col), F.lit(label))
