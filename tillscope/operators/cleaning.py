"""Generic cleaning operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillscope.functions.text import clean_text
from tillscope.functions.time import parse_timestamp_text


def normalize_strings(df: DataFrame, columns: Sequence[str] | None = None,
                      case: str = "lower") -> DataFrame:
    """Trim spaces and change case of ``columns`` in one projection.

    ``columns=None`` means every string column. Names that are not columns of
    ``df`` are ignored (matching is case-sensitive) and ``[]`` changes
    nothing. ``case`` is ``"lower"``, ``"upper"`` or anything else to only
    trim. Named non-string columns become text. Column order is kept.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    wanted = set(columns)
    return df.withColumns({c: clean_text(F.col(c), case) for c in df.columns if c in wanted})


def fill_nulls(df: DataFrame, mapping: Mapping[str, object] | None = None) -> DataFrame:
    """Replace nulls with a constant per named column.

    The constant is cast to the column's type, so types never change; other
    values, empty strings included, are untouched. An unknown column raises.
    An empty or missing mapping returns ``df`` unchanged.
    """
    if not mapping:
        return df
    types = {f.name: f.dataType for f in df.schema.fields}
    unknown = [c for c in mapping if c not in types]
    if unknown:
        raise ValueError(f"fill_nulls: unknown columns {unknown}")
    return df.withColumns({
        c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in mapping.items()})


def _cast(col: Column, source: T.DataType, target: str | T.DataType, strict: bool) -> Column:
    target_type = target if isinstance(target, T.DataType) else None
    name = target_type.simpleString() if target_type else str(target).strip().lower()
    if isinstance(source, T.StringType) and name in ("timestamp", "timestamp_ntz"):
        # Text times are read in the one accepted layout, never guessed.
        parsed = parse_timestamp_text(col)
        return parsed if name == "timestamp_ntz" else parsed.cast("timestamp")
    if strict:
        return col.cast(target)
    return col.try_cast(target)


def cast_columns(df: DataFrame, types: Mapping[str, str | T.DataType],
                 strict: bool = False) -> DataFrame:
    """Change column types in place.

    Values that cannot be represented in the target type become null
    (``try_cast``) unless ``strict``, which lets Spark raise instead. Text
    converted to a timestamp must be ``yyyy-MM-dd HH:mm:ss``. Column names
    and order are unchanged.
    """
    source = {f.name: f.dataType for f in df.schema.fields}
    unknown = [c for c in types if c not in source]
    if unknown:
        raise ValueError(f"cast_columns: unknown columns {unknown}")
    return df.withColumns({c: _cast(F.col(c), source[c], t, strict) for c, t in types.items()})


def range_filter(df: DataFrame, column: str, lower=None, upper=None) -> DataFrame:
    """Keep rows with ``lower <= column <= upper``; each bound is optional.

    Any bound drops nulls; without bounds every row is kept. The predicate is
    a plain comparison, so it reaches the Parquet scan as a pushed filter.
    """
    c = F.col(column)
    if lower is not None:
        df = df.where(c >= F.lit(lower))
    if upper is not None:
        df = df.where(c <= F.lit(upper))
    return df


def dedup_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; null equals null.

    A hash aggregate on all columns: repeats collapse in the map-side partial
    aggregate before the shuffle, so a heavily repeated row costs nothing.
    """
    return df.distinct()


def dedup_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one whole row per key, chosen repeatably.

    The survivor is the row that comes first when the key's rows are sorted
    by the other columns in table order, ascending, nulls last (NaN sorts
    above every number). Null keys form one group. It is computed as a
    ``min`` over a struct, an aggregate with a map-side partial step, so a
    key holding a large share of the rows is reduced before the shuffle and
    never sorted in one task. Column order is kept.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("dedup_by_key needs at least one key column")
    others = [c for c in df.columns if c not in keys]
    # (is-null flag, value) pairs make nulls sort after values.
    order = F.struct(*[
        F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(f"f{i}")
        for i, c in enumerate(others)])
    best = df.groupBy(*keys).agg(F.min(order).alias("_first"))
    return best.select(*[
        F.col(c) if c in keys else F.col(f"_first.f{others.index(c)}.v").alias(c)
        for c in df.columns])
