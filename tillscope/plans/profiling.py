"""Profiles of whole raw tables.

Every profile reads all rows: nothing is capped or sampled. Wide one-pass
aggregates compute per-column statistics; only where values must be grouped
(distinct values, sorting for exact quantiles) are the columns unpivoted to a
long (table, column, value) form.

``tables`` arguments are ``{table_name: DataFrame}`` in output order.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillscope.functions.time import month_start, parse_timestamp_text
from tillscope.operators.quantiles import approx_quantiles, exact_quantiles
from tillscope.operators.ranking import top_n_per_group

QUARTILES = (0.25, 0.5, 0.75)
HISTOGRAM_BINS = 50
DENSITY_POINTS = 200
TOP_VALUES = 10


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _columns_table(spark: SparkSession, tables: Mapping[str, DataFrame], kinds=None) -> DataFrame:
    """(table_name, position, column_name, data_type) from the schemas."""
    rows = [(name, i + 1, f.name, f.dataType.simpleString())
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)
            if kinds is None or isinstance(f.dataType, kinds)]
    schema = "table_name string, position int, column_name string, data_type string"
    return spark.createDataFrame(rows, schema)


def _is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def _present_double(c: Column) -> Column:
    """The value as a double, with NaN as missing."""
    d = c.cast("double")
    return F.when(~F.isnan(d), d)


def _long(name: str, df: DataFrame, columns: Sequence[str], value: Column,
          labels: Sequence[int] | None = None) -> DataFrame:
    """Unpivot ``columns`` of ``df`` to (table_name, column_name, value).

    ``labels``, when given, stand in ``column_name`` instead of the names.
    """
    pairs = F.array(*[F.struct(F.lit(label).alias("column_name"), value(F.col(c)).alias("value"))
                      for label, c in zip(labels or columns, columns, strict=True)])
    return df.select(F.lit(name).alias("table_name"), F.inline(pairs))


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Name, position, type and null fraction of every column.

    One aggregate per table counts rows and non-null values of every column;
    NaN, infinity and '' count as present. The fraction is null for a table
    without rows.
    """
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count(F.col(f.name)).alias(f"_c{i}") for i, f in enumerate(fields)])
        entries = F.array(*[F.struct(
            F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            (F.lit(1.0) - F.try_divide(F.col(f"_c{i}"), F.col("_rows"))).alias("null_fraction"))
            for i, f in enumerate(fields)])
        parts.append(counts.select(F.lit(name).alias("table_name"), F.inline(entries)))
    return _union_all(parts)


def describe_numeric(tables: Mapping[str, DataFrame], exact: bool = True,
                     accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per numeric column.

    Values are doubles; null and NaN are missing, infinities are values.
    With ``exact`` the quartiles interpolate linearly between order
    statistics (see :func:`tillscope.operators.quantiles.exact_quantiles`);
    otherwise ``percentile_approx`` with ``accuracy`` returns actual values
    within ``1/accuracy`` of the target rank, from mergeable summaries.
    """
    spark = next(iter(tables.values())).sparkSession
    stats_parts, long_parts = [], []
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if _is_numeric(f.dataType)]
        if not cols:
            continue
        aggs = []
        for i, c in enumerate(cols):
            v = _present_double(F.col(c))
            aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"),
                     F.stddev_samp(v).alias(f"s{i}"), F.min(v).alias(f"lo{i}"),
                     F.max(v).alias(f"hi{i}")]
        wide = df.agg(*aggs)
        entries = F.array(*[F.struct(
            F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
            F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max")) for i, c in enumerate(cols)])
        stats_parts.append(wide.select(F.lit(name).alias("table_name"), F.inline(entries)))
        long_parts.append(_long(name, df, cols, _present_double))
    stats = _union_all(stats_parts)
    values = _union_all(long_parts)
    keys = ["table_name", "column_name"]
    if exact:
        q = exact_quantiles(values, keys, "value", QUARTILES)
        wide_q = q.groupBy(*keys).pivot("p", list(QUARTILES)).agg(F.first("quantile"))
        quartiles = wide_q.select(*keys, *[F.col(f"`{p}`").alias(f"q{int(p * 100)}")
                                           for p in QUARTILES])
    else:
        q = approx_quantiles(values, keys, "value", QUARTILES, accuracy)
        quartiles = q.select(*keys, *[F.col("q")[i].alias(f"q{int(p * 100)}")
                                      for i, p in enumerate(QUARTILES)])
    stats = stats.join(quartiles, keys, "left")
    columns = _columns_table(spark, tables, T.NumericType).select("table_name", "column_name")
    return columns.join(stats, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", F.coalesce("count", F.lit(0)).alias("count"), "mean", "std",
        "min", "q25", "q50", "q75", "max")


def describe_categorical(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Present count, distinct count, most frequent value and its frequency
    of every string column; values compared exactly, '' included.

    Values are counted per (column, value) with a map-side partial aggregate, so
    a value repeated on a third of the rows is one row per task before the
    shuffle. Columns go by numbers there, as their names would take more memory
    than most values. The counts are then summed up in one aggregate without
    keys, which needs no sort of all distinct values. Ties for the top value go
    to the smallest value.
    """
    spark = next(iter(tables.values())).sparkSession
    parts, names = [], []
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if cols:
            labels = range(len(names), len(names) + len(cols))
            parts.append(_long(name, df, cols, lambda c: c, labels))
            names += [(name, c) for c in cols]
    values = (_union_all(parts).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))

    def of(i: int, column: Column) -> Column:
        return F.when(F.col("column_name") == i, column)

    best = F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value"))
    summed = values.agg(*[total for i in range(len(names)) for total in (
        F.sum(of(i, F.col("n"))).alias(f"n{i}"), F.count(of(i, F.lit(1))).alias(f"u{i}"),
        F.min(of(i, best)).alias(f"t{i}"))])
    per_column = summed.select(F.inline(F.array(*[F.struct(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.col(f"n{i}").alias("count"), F.col(f"u{i}").alias("unique"), F.col(f"t{i}").alias("_top"))
        for i, (table, column) in enumerate(names)])))
    columns = _columns_table(spark, tables, T.StringType).select("table_name", "column_name")
    return columns.join(per_column, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", F.coalesce("count", F.lit(0)).alias("count"),
        F.coalesce("unique", F.lit(0)).alias("unique"), F.col("_top.value").alias("top"),
        (-F.col("_top.neg")).alias("freq"))


def amount_histogram(df: DataFrame, column: str = "purchase_amount",
                     bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the smallest to the largest
    value, empty bins included; the last bin also holds the maximum.

    The range comes from one scalar subquery, so every task bins its own
    rows and only (bin, count) pairs are shuffled. When all values are equal
    the range is widened by 0.5 on each side.
    """
    values = df.select(F.col(column).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    stats = values.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    st = stats.select(F.struct("lo", "hi")).scalar()
    lo0, hi0 = st.getField("lo"), st.getField("hi")
    lo = F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0)
    hi = F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0)
    width = (hi - lo) / bins
    binned = values.select(
        F.least(F.greatest(F.floor((F.col("_v") - lo) / width) + 1, F.lit(1)),
                F.lit(bins)).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", (lo + (F.col("bin") - 1) * width).alias("lower"),
                    (lo + F.col("bin") * width).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def amount_density(df: DataFrame, column: str = "purchase_amount",
                   points: int = DENSITY_POINTS, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Gaussian kernel density of the values on an evenly spaced grid.

    Bandwidth ``h = s * n^(-1/5)`` (Scott's rule, s the sample deviation);
    ``points`` grid points from min to max, both included. ``scaled`` is the
    density times ``n * (max - min) / bins``, the curve on the count scale of
    :func:`amount_histogram`. No rows for fewer than two values or s = 0.

    Equal values are grouped first. Each distinct value then yields its
    kernel contribution to every grid point, which a map-side partial
    aggregate sums in the same stage, so each task sends one row per grid
    point and no (value, point) table is ever stored or shuffled.
    """
    values = df.select(F.col(column).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("_v").alias("s"),
                       F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    st = stats.select(F.struct("n", "s", "lo", "hi")).scalar()
    n, s, lo, hi = (st.getField(f) for f in ("n", "s", "lo", "hi"))
    h = s * F.pow(n.cast("double"), F.lit(-0.2))
    step = (hi - lo) / (points - 1)

    def grid(i: Column, low: Column = lo, high: Column = hi, by: Column = step) -> Column:
        return F.when(i == points - 1, high).otherwise(low + i * by)

    distinct = values.groupBy("_v").agg(F.count(F.lit(1)).cast("double").alias("_c"))
    # Subqueries may not appear inside the lambda, so the stats become columns.
    with_stats = distinct.select("_v", "_c", lo.alias("_lo"), hi.alias("_hi"),
                                 step.alias("_step"), h.alias("_h")).where(F.col("_h") > 0)
    contributions = with_stats.select(F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(points - 1)),
        lambda i: F.col("_c") * F.exp(F.lit(-0.5) * F.pow(
            (grid(i, F.col("_lo"), F.col("_hi"), F.col("_step")) - F.col("_v")) / F.col("_h"),
            2)))).alias("_i", "_k"))
    sums = contributions.groupBy("_i").agg(F.sum("_k").alias("_k"))
    density = F.col("_k") / (n.cast("double") * h * F.lit(math.sqrt(2 * math.pi)))
    return (sums.where((n >= 2) & (s > 0))
            .select((F.col("_i") + 1).cast("int").alias("point"), grid(F.col("_i")).alias("x"),
                    density.alias("density"),
                    (density * n * (hi - lo) / bins).alias("scaled")))


def top_values(df: DataFrame, columns: Sequence[str] = ("category", "city_id"),
               n: int = TOP_VALUES) -> DataFrame:
    """The ``n`` most frequent non-null raw values of each column, as text.

    Ties go to the smaller value in code-point order; ``rank`` is 1..n.
    """
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])))
    counts = (long.where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))
    best = top_n_per_group(counts, ["column_name"],
                           [F.col("count").desc(), F.col("value").asc()], n, "rank")
    return best.select("column_name", F.col("rank").cast("int"), "value", "count")


def merchant_correlation(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns.

    Pairs use the rows where both values are present and finite. One
    aggregate computes ``regr_sxy``, ``regr_sxx`` and ``regr_syy`` for each
    unordered pair; the result is mirrored, so (a, b) equals (b, a). Null
    when fewer than two rows or a side without variance; the diagonal is 1
    wherever the column varies.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if _is_numeric(f.dataType)]
    columns = list(columns)

    def finite(c: str) -> Column:
        d = F.col(c).cast("double")
        return F.when(~F.isnan(d) & (F.abs(d) != float("inf")), d)

    clean = df.select(*[finite(c).alias(f"c{i}") for i, c in enumerate(columns)])
    aggs, pairs = [], []
    for i in range(len(columns)):
        for j in range(i, len(columns)):
            y, x = F.col(f"c{i}"), F.col(f"c{j}")
            aggs += [F.regr_sxy(y, x).alias(f"xy_{i}_{j}"), F.regr_sxx(y, x).alias(f"xx_{i}_{j}"),
                     F.regr_syy(y, x).alias(f"yy_{i}_{j}")]
            pairs.append((i, j))
    sums = clean.agg(*aggs)
    entries = []
    for i, j in pairs:
        xx, yy = F.col(f"xx_{i}_{j}"), F.col(f"yy_{i}_{j}")
        if i == j:
            corr = F.when(xx > 0, F.lit(1.0))
        else:
            corr = F.when((xx > 0) & (yy > 0),
                          F.try_divide(F.col(f"xy_{i}_{j}"), F.sqrt(xx * yy)))
        entries.append(F.struct(F.lit(columns[i]).alias("column_a"),
                                F.lit(columns[j]).alias("column_b"), corr.alias("corr")))
        if i != j:
            entries.append(F.struct(F.lit(columns[j]).alias("column_a"),
                                    F.lit(columns[i]).alias("column_b"), corr.alias("corr")))
    return sums.select(F.inline(F.array(*entries)))


def monthly_counts(df: DataFrame, column: str = "purchase_date") -> DataFrame:
    """Rows per calendar month from the first to the last readable month,
    months without rows as 0, labelled by the month's last day."""
    dtype = df.schema[column].dataType
    ts = parse_timestamp_text(F.col(column)) if isinstance(dtype, T.StringType) else F.col(
        column).cast("timestamp_ntz")
    months = df.select(month_start(ts).alias("month")).where(F.col("month").isNotNull())
    counts = months.groupBy("month").agg(F.count(F.lit(1)).alias("num_sales"))
    # Each month also stands for the empty months up to the next; one row per month.
    following = F.lead("month").over(Window.orderBy("month"))
    until = F.coalesce(F.add_months(following, -1), F.col("month"))
    filled = counts.withColumn("_until", until).withColumn("_month", F.explode(
        F.sequence("month", "_until", F.expr("INTERVAL 1 MONTH"))))
    return filled.select(
        F.last_day("_month").alias("month_end"),
        F.when(F.col("_month") == F.col("month"), F.col("num_sales")).otherwise(0)
        .cast("long").alias("num_sales"))


def column_profile_documented(tables: Mapping[str, DataFrame],
                              dictionary: DataFrame) -> DataFrame:
    """:func:`column_profile` with each column's description, null when the
    data dictionary does not describe it."""
    docs = (dictionary.select("table_name", "column_name", "description")
            .dropDuplicates(["table_name", "column_name"]))
    return (column_profile(tables).join(docs, ["table_name", "column_name"], "left")
            .select("table_name", "column_name", "data_type", "null_fraction", "description"))


def schema_check(tables: Mapping[str, DataFrame], dictionary: DataFrame,
                 inherits: Mapping[str, str] | None = None) -> DataFrame:
    """Compare actual columns and types with the data dictionary.

    ``inherits`` maps a table to another whose documented columns it also
    expects (new deliveries carry every historical column). Status per
    (table, column): ``ok``, ``type_mismatch``, ``missing`` or
    ``undocumented``; types compare ignoring case, names exactly.
    """
    spark = dictionary.sparkSession
    inherits = dict(inherits or {})
    documented = dictionary.select("table_name", "column_name", "data_type").dropDuplicates(
        ["table_name", "column_name"])
    extra = [documented.where(F.col("table_name") == F.lit(parent))
             .withColumn("table_name", F.lit(child)) for child, parent in inherits.items()]
    expected = _union_all([documented, *extra]).dropDuplicates(["table_name", "column_name"])
    expected = expected.where(F.col("table_name").isin(list(tables)))
    actual = _columns_table(spark, tables).select(
        "table_name", "column_name", F.col("data_type").alias("actual_type"))
    joined = expected.withColumnRenamed("data_type", "expected_type").join(
        actual, ["table_name", "column_name"], "full")
    status = (F.when(F.col("actual_type").isNull(), F.lit("missing"))
              .when(F.col("expected_type").isNull(), F.lit("undocumented"))
              .when(F.lower("expected_type") == F.lower("actual_type"), F.lit("ok"))
              .otherwise(F.lit("type_mismatch")))
    return joined.select("table_name", "column_name", "expected_type", "actual_type",
                         status.alias("status"))


def missing_required_columns(tables: Mapping[str, DataFrame],
                             required: Mapping[str, Sequence[str]]) -> list[tuple[str, str]]:
    """(table, column) pairs that jobs need and the tables lack, from the
    schemas alone (no data is read)."""
    return [(t, c) for t, cols in required.items() for c in cols
            if t not in tables or c not in tables[t].columns]


def raw_data_profile(merchants: DataFrame, transactions: DataFrame) -> DataFrame:
    """The whole exploratory profile of both raw tables in one long table.

    Sections: ``columns`` (type and null fraction), ``numeric`` (summary with
    approximate quartiles, suited to very large tables), ``categorical``,
    ``histogram`` and ``density`` of sale amounts, ``top_values`` of sale
    category and city, ``correlation`` of numeric merchant columns and
    ``monthly_counts`` of sales. Columns: section, table_name, column_name,
    item, value (double) and label (text).
    """
    tables = {"merchants": merchants, "historical_transactions": transactions}
    tx = "historical_transactions"

    def rows(df: DataFrame, section: str, table: Column | str, column: Column, item: Column,
             value: Column, label: Column | None = None) -> DataFrame:
        table_col = F.lit(table) if isinstance(table, str) else table
        label_col = label if label is not None else F.lit(None)
        return df.select(F.lit(section).alias("section"), table_col.alias("table_name"),
                         column.alias("column_name"), item.cast("string").alias("item"),
                         value.cast("double").alias("value"),
                         label_col.cast("string").alias("label"))

    profile = column_profile(tables)
    numeric = describe_numeric(tables, exact=False)
    stats = F.array(*[F.struct(F.lit(s).alias("k"), F.col(s).cast("double").alias("v"))
                      for s in ("count", "mean", "std", "min", "q25", "q50", "q75", "max")])
    numeric_long = numeric.select("table_name", "column_name", F.inline(stats))
    categorical = describe_categorical(tables)
    cat_stats = F.array(*[F.struct(F.lit(s).alias("k"), F.col(s).cast("double").alias("v"))
                          for s in ("count", "unique", "freq")])
    cat_long = categorical.select("table_name", "column_name", "top", F.inline(cat_stats))
    hist = amount_histogram(transactions)
    density = amount_density(transactions)
    tops = top_values(transactions)
    corr = merchant_correlation(merchants)
    months = monthly_counts(transactions)
    return _union_all([
        rows(profile, "columns", F.col("table_name"), F.col("column_name"),
             F.col("position"), F.col("null_fraction"), F.col("data_type")),
        rows(numeric_long, "numeric", F.col("table_name"), F.col("column_name"), F.col("k"),
             F.col("v")),
        rows(cat_long, "categorical", F.col("table_name"), F.col("column_name"), F.col("k"),
             F.col("v"), F.when(F.col("k") == "freq", F.col("top"))),
        rows(hist, "histogram", tx, F.lit("purchase_amount"), F.col("bin"), F.col("count"),
             F.format_string("[%s, %s)", F.col("lower"), F.col("upper"))),
        rows(density, "density", tx, F.lit("purchase_amount"), F.col("point"),
             F.col("scaled"), F.col("x").cast("string")),
        rows(tops, "top_values", tx, F.col("column_name"), F.col("rank"), F.col("count"),
             F.col("value")),
        rows(corr, "correlation", "merchants", F.col("column_a"), F.col("column_b"),
             F.col("corr")),
        rows(months, "monthly_counts", tx, F.lit("purchase_date"), F.col("month_end"),
             F.col("num_sales")),
    ])
