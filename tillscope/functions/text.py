"""Text normalisation for keys and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_text(col: Column | str, case: str = "lower") -> Column:
    """Strip spaces (U+0020 only) at both ends, then change case.

    Tabs and other white space stay, and no Unicode normalisation is done, so
    a tab-prefixed key or a decomposed accent remains a value of its own.
    ``case`` is ``"lower"``, ``"upper"`` or anything else to keep the case.
    The input is cast to text first, so numbers become their decimal text.
    """
    c = F.trim(as_column(col).cast("string"))
    if case == "lower":
        return F.lower(c)
    if case == "upper":
        return F.upper(c)
    return c


def id_text(col: Column | str) -> Column:
    """An integer id as its decimal text (``-1`` stays ``'-1'``)."""
    return as_column(col).cast("string")
