"""Sales reports over the clean sales.

``sales`` is the clean sale table (see :mod:`tillscope.plans.prepare`) and
``merchants`` the clean merchant table. Every report is a lazy DataFrame.

Reports by merchant label aggregate the sales by merchant key first, then
attach names and aggregate again by label. The fact table is therefore never
joined row by row: only one row per key (and report key) reaches the join,
a merchant key holding a large share of all sales is reduced map-side, and
the join input is small enough for Spark to broadcast when its measured size
allows. Sums of decimals are exact, so the two-step totals equal a direct
aggregate.

Rankings add the group keys as ascending tie-breakers (nulls last), so every
result is repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.labels import category_label, merchant_label
from tillscope.functions.time import clock_hour_label, minute_label, month_label, month_start
from tillscope.operators.aggregate import AMOUNT, sales_totals
from tillscope.operators.cleaning import range_filter
from tillscope.operators.joins import skew_safe_left_join
from tillscope.operators.ranking import rank_within_groups, top_n, top_n_per_group
from tillscope.plans.prepare import merchant_names

# Instalment economics: gross margin on a sale, share of the price unpaid when
# a buyer defaults (half way through), and the default rate.
GROSS_MARGIN = 0.25
DEFAULT_UNPAID_SHARE = 0.5
DEFAULT_RATE = 0.229

# Amount band edges: below the first edge is a refund band, then [a, b) bands,
# then everything at or above the last edge.
AMOUNT_BAND_EDGES = (0, 10, 50, 100, 500, 1000)

# Columns of merchant_totals: sum of amounts, number of sales, number of non-null amounts.
_TOTAL, _NUM_SALES, _NUM_AMOUNTS = "_total", "_n", "_n_amount"


def _sum_type(df: DataFrame, amount: str = AMOUNT):
    """Type of ``sum(amount)``: ``decimal(p+10, s)`` for decimals."""
    return df.select(F.sum(amount)).schema[0].dataType


def _desc_total(total: str = "total_sales") -> Column:
    return F.col(total).desc_nulls_last()


def merchant_totals(sales: DataFrame, keys: Sequence[str] = (),
                    amount: str | None = AMOUNT) -> DataFrame:
    """Number of sales per (merchant key, ``keys``) and, with ``amount``, its totals.

    Reports that only add up sales by these columns take the totals in place of
    ``sales``, so that two of them need not both read every sale. Totals are
    added up again when they have more keys.
    """
    keys = ["merchant_id", *keys]
    measures = [c for c in (_TOTAL, _NUM_SALES, _NUM_AMOUNTS) if c in sales.columns]
    if _NUM_SALES in measures:
        return sales if set(sales.columns) == {*keys, *measures} else sales.groupBy(*keys).agg(
            *[F.sum(c).cast(sales.schema[c].dataType).alias(c) for c in measures])
    amounts = [F.sum(amount).alias(_TOTAL), F.count(amount).alias(_NUM_AMOUNTS)] if amount else []
    return sales.groupBy(*keys).agg(F.count(F.lit(1)).alias(_NUM_SALES), *amounts)


def labelled_totals(sales: DataFrame, merchants: DataFrame, keys: Sequence[str] = (),
                    amount: str = AMOUNT) -> DataFrame:
    """Totals per (merchant label, ``keys``) with the merchant join after a
    per-key pre-aggregation. ``sales`` may be their :func:`merchant_totals`.

    Columns: ``merchant``, ``keys``, ``total_sales`` (sum of non-null
    amounts, null when none), ``num_sales`` (all rows), ``amount_count``
    (non-null amounts) and ``num_keys`` (distinct non-null merchant keys).
    Merchant totals without amounts give no ``total_sales`` and ``amount_count``.
    """
    keys = list(keys)
    per_key = merchant_totals(sales, keys, amount)
    labelled = (per_key.join(merchant_names(merchants), "merchant_id", "left")
                .withColumn("merchant", merchant_label()))
    amounts = [F.sum(_TOTAL).cast(per_key.schema[_TOTAL].dataType).alias("total_sales"),
               F.sum(_NUM_AMOUNTS).alias("amount_count")] if _TOTAL in per_key.columns else []
    return labelled.groupBy("merchant", *keys).agg(
        F.sum(_NUM_SALES).alias("num_sales"), F.count("merchant_id").alias("num_keys"), *amounts)


def top_merchants(sales: DataFrame, merchants: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` merchant labels with the highest total sales.

    A label is the merchant's clean name, else the sale's merchant key; keys
    sharing a name merge into one line and a null label is one group.
    """
    totals = labelled_totals(sales, merchants).select("merchant", "total_sales", "num_sales")
    return top_n(totals, n, [_desc_total(), F.col("merchant").asc_nulls_last()])


def avg_sale_by_merchant_state(sales: DataFrame, merchants: DataFrame) -> DataFrame:
    """Mean sale per merchant label and sale state, highest first.

    The mean is over non-null amounts, as a double (exact decimal sum divided
    by the count), null when every amount is null.
    """
    totals = labelled_totals(sales, merchants, ["state_id"])
    avg = F.try_divide(F.col("total_sales").cast("double"), F.col("amount_count"))
    return (totals.select("merchant", "state_id", avg.alias("avg_amount"))
            .orderBy(F.col("avg_amount").desc_nulls_last(), F.col("merchant").asc_nulls_last(),
                     F.col("state_id").asc_nulls_last()))


def top_times_by_category(sales: DataFrame, n: int = 3, grain: str = "minute") -> DataFrame:
    """The ``n`` times of day (minutes ``HHmm`` by default, or clock hours)
    with the highest sales per category.

    The category is the clean value: null is its own group and '' another.
    """
    totals = (sales.withColumn("hour", time_label("purchase_date", grain))
              .groupBy("category", "hour").agg(F.sum(AMOUNT).alias("total_sales")))
    best = top_n_per_group(totals, ["category"],
                           [_desc_total(), F.col("hour").asc_nulls_last()], n)
    return best.orderBy(F.col("category").asc_nulls_first(), _desc_total(),
                        F.col("hour").asc_nulls_last())


def popular_merchant_by_city(sales: DataFrame, merchants: DataFrame) -> DataFrame:
    """Per sale city, the (merchant label, category) pair with most sales.

    A merchant selling in two categories makes two pairs. Ties go to the
    smaller label (nulls last), then the smaller category. Cities are
    ordered as text, so '10' precedes '2'.
    """
    pairs = labelled_totals(sales.withColumn("category", category_label()), merchants,
                            ["city_id", "category"])
    best = top_n_per_group(
        pairs.select("city_id", "merchant", "category", "num_sales"), ["city_id"],
        [F.col("num_sales").desc(), F.col("merchant").asc_nulls_last(),
         F.col("category").asc_nulls_last()], 1)
    return best.orderBy(F.col("city_id").asc_nulls_first())


def city_category_counts(sales: DataFrame) -> DataFrame:
    """Sales per (city, category) pair in long form, no zero cells.

    ``sales`` may be their :func:`merchant_totals`.
    """
    number = F.sum(_NUM_SALES) if _NUM_SALES in sales.columns else F.count(F.lit(1))
    counts = (sales.withColumn("category", category_label())
              .groupBy("city_id", "category").agg(number.alias("num_sales")))
    return counts.orderBy(F.col("city_id").asc_nulls_first(), F.col("num_sales").desc(),
                          F.col("category").asc_nulls_last())


def _top_by_total(sales: DataFrame, key: Column, name: str, n: int) -> DataFrame:
    totals = sales_totals(sales.withColumn(name, key), [name])
    return top_n(totals, n, [_desc_total(), F.col(name).asc_nulls_last()])


def top_cities(sales: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` sale cities with the highest total sales."""
    return _top_by_total(sales, F.col("city_id"), "city_id", n)


def top_categories(sales: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` categories with the highest total sales; null is labelled."""
    return _top_by_total(sales, category_label(), "category", n)


def time_label(ts: Column | str, grain: str = "minute") -> Column:
    """Time of day as ``HHmm`` (``grain="minute"``) or ``HH00`` (``"hour"``)."""
    if grain == "minute":
        return minute_label(ts)
    if grain == "hour":
        return clock_hour_label(ts)
    raise ValueError(f"grain must be 'minute' or 'hour', not {grain!r}")


def top_times(sales: DataFrame, n: int = 5, grain: str = "minute") -> DataFrame:
    """The ``n`` times of day with the highest total sales: minutes of day
    (``HHmm``) by default, clock hours (``HH00``) with ``grain="hour"``."""
    return _top_by_total(sales, time_label("purchase_date", grain), "hour", n)


def top_clock_hours(sales: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` clock hours (``HH00``) with the highest total sales."""
    return top_times(sales, n, grain="hour")


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Totals per month label ('Apr 2017'), ordered as text, null first."""
    totals = sales_totals(sales.withColumn("month", month_label("purchase_date")), ["month"])
    return totals.orderBy(F.col("month").asc_nulls_first())


def monthly_sales_chronological(sales: DataFrame) -> DataFrame:
    """Totals per calendar month in date order; undated sales last."""
    totals = sales_totals(sales.withColumn("month_start", month_start("purchase_date")),
                          ["month_start"])
    return (totals.select("month_start", month_label("month_start").alias("month"),
                          "total_sales", "num_sales")
            .orderBy(F.col("month_start").asc_nulls_last()))


def _installment_figures(s: Column, gross_margin: float, unpaid_share: float,
                         default_rate: float) -> list[Column]:
    s_double = s.cast("double")
    gross = s_double * F.lit(gross_margin)
    loss = s_double * F.lit(unpaid_share) * F.lit(default_rate)
    return [gross.alias("gross_profit"), loss.alias("expected_loss"),
            (gross - loss).alias("net_profit"), ((gross - loss) > 0).alias("profitable")]


def installment_profit(sales: DataFrame, gross_margin: float = GROSS_MARGIN,
                       unpaid_share: float = DEFAULT_UNPAID_SHARE,
                       default_rate: float = DEFAULT_RATE) -> DataFrame:
    """Profitability of sales paid in more than one instalment.

    S is the sum of their amounts (0 when none); gross profit is
    ``gross_margin * S``, the expected loss ``unpaid_share * default_rate * S``
    and the verdict ``net > 0``. Always exactly one row.
    """
    dtype = _sum_type(sales)
    total = (sales.where(F.col("installments") > 1)
             .agg(F.coalesce(F.sum(AMOUNT), F.lit(0).cast(dtype)).alias("installment_sales")))
    return total.select("installment_sales", *_installment_figures(
        F.col("installment_sales"), gross_margin, unpaid_share, default_rate))


def installment_profit_by_term(sales: DataFrame, gross_margin: float = GROSS_MARGIN,
                               unpaid_share: float = DEFAULT_UNPAID_SHARE,
                               default_rate: float = DEFAULT_RATE) -> DataFrame:
    """The instalment figures per instalment count above one."""
    dtype = _sum_type(sales)
    per_term = (sales.where(F.col("installments") > 1).groupBy("installments")
                .agg(F.count(F.lit(1)).alias("num_sales"),
                     F.coalesce(F.sum(AMOUNT), F.lit(0).cast(dtype)).alias("installment_sales")))
    return per_term.select("installments", "num_sales", "installment_sales",
                           *_installment_figures(F.col("installment_sales"), gross_margin,
                                                 unpaid_share, default_rate))


def installment_mix(sales: DataFrame) -> DataFrame:
    """Sales and amount per instalment count as given, with share of sales."""
    per_term = sales_totals(sales, ["installments"])
    share = F.col("num_sales") / sales.agg(F.count(F.lit(1))).scalar()
    return per_term.select("installments", "num_sales", "total_sales",
                           share.cast("double").alias("share_of_sales"))


def installment_receivables(sales: DataFrame, unpaid_share: float = DEFAULT_UNPAID_SHARE,
                            default_rate: float = DEFAULT_RATE) -> DataFrame:
    """Money that instalment sales bring in, by the month in which it is due.

    A sale in n instalments pays n equal parts, the first in its own month.
    ``default_rate`` of the buyers stop when ``unpaid_share`` of the price is
    open, so later parts are expected to bring less. Sales are added up per month
    and instalment count before they are spread, so their number does not
    matter. Parts of undated sales form one row with a null month.
    """
    terms = (sales.where((F.col("installments") > 1) & F.col(AMOUNT).isNotNull())
             .groupBy(month_start("purchase_date").alias("month"), F.col("installments").alias("n"))
             .agg(F.sum(AMOUNT).cast("double").alias("amount"), F.count("*").alias("num_sales")))
    parts = terms.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n"))))
    paid = F.col("n") * (1 - unpaid_share)
    unpaid = F.least(F.greatest(F.col("k") - paid, F.lit(0.0)), F.lit(1.0))
    part = F.col("amount") / F.col("n")
    return (parts.groupBy(F.add_months("month", F.col("k") - 1).alias("due_month"))
            .agg(F.sum("num_sales").alias("num_parts"), F.sum(part).alias("due_amount"),
                 F.sum(part * (1 - default_rate * unpaid)).alias("expected_amount")))


def amount_band(amount: Column, edges: Sequence[float] = AMOUNT_BAND_EDGES) -> Column:
    """Band label of an amount: 'negative', '0-10', ..., '1000+', 'missing'."""
    edges = list(edges)
    band = F.when(amount.isNull(), F.lit("missing")).when(amount < F.lit(edges[0]),
                                                          F.lit("negative"))
    for lo, hi in zip(edges, edges[1:]):
        band = band.when(amount < F.lit(hi), F.lit(f"{lo}-{hi}"))
    return band.otherwise(F.lit(f"{edges[-1]}+"))


def amount_band_counts(sales: DataFrame, edges: Sequence[float] = AMOUNT_BAND_EDGES) -> DataFrame:
    """Sales count and total per amount band; only bands with sales."""
    banded = sales.withColumn("band", amount_band(F.col(AMOUNT), edges))
    return banded.groupBy("band").agg(F.count(F.lit(1)).alias("num_sales"),
                                      F.sum(AMOUNT).alias("total_sales"))


def merchant_sales_summary(sales: DataFrame, merchants: DataFrame) -> DataFrame:
    """Per merchant key: count, total, mean, first/last purchase, distinct
    cards and cities, with the key's display label."""
    per_key = sales.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("num_sales"),
        F.sum(AMOUNT).alias("total_sales"),
        F.count(AMOUNT).alias("_n_amount"),
        F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"),
        F.count_distinct("card_id").alias("num_cards"),
        F.count_distinct("city_id").alias("num_cities"))
    labelled = per_key.join(merchant_names(merchants), "merchant_id", "left")
    return labelled.select(
        "merchant_id", merchant_label().alias("merchant"), "num_sales", "total_sales",
        F.try_divide(F.col("total_sales").cast("double"), F.col("_n_amount")).alias("avg_amount"),
        "first_purchase", "last_purchase", "num_cards", "num_cities")


def merchant_monthly_sales(sales: DataFrame, merchants: DataFrame) -> DataFrame:
    """Totals per merchant label and calendar month (null month a group)."""
    monthly = sales.withColumn("month_start", month_start("purchase_date"))
    return labelled_totals(monthly, merchants, ["month_start"]).select(
        "merchant", "month_start", "total_sales", "num_sales")


def city_monthly_sales(sales: DataFrame) -> DataFrame:
    """Totals per sale city and calendar month."""
    monthly = sales.withColumn("month_start", month_start("purchase_date"))
    return sales_totals(monthly, ["city_id", "month_start"]).select(
        "city_id", "month_start", "total_sales", "num_sales")


def category_share_by_city(sales: DataFrame) -> DataFrame:
    """Each category's share of its city's sales amount.

    The city sum comes from a window over the (city, category) aggregate, a
    table with one row per pair, not over the sales.
    """
    pairs = (sales.withColumn("category", category_label())
             .groupBy("city_id", "category")
             .agg(F.count(F.lit(1)).alias("num_sales"), F.sum(AMOUNT).alias("total_sales")))
    city_total = F.sum("total_sales").over(Window.partitionBy("city_id"))
    share = F.try_divide(F.col("total_sales").cast("double"), city_total.cast("double"))
    return pairs.select("city_id", "category", "num_sales", "total_sales",
                        F.when(city_total != 0, share).alias("share"))


def card_spend_summary(sales: DataFrame) -> DataFrame:
    """Per paying card: sales, amount, distinct merchants, active period."""
    return sales.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("num_sales"),
        F.sum(AMOUNT).alias("total_sales"),
        F.count_distinct("merchant_id").alias("num_merchants"),
        F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"))


def distinct_cards_by_month(sales: DataFrame) -> DataFrame:
    """Active cards and sales per calendar month."""
    dated = sales.where(F.col("purchase_date").isNotNull()).withColumn(
        "month_start", month_start("purchase_date"))
    return dated.groupBy("month_start").agg(
        F.count_distinct("card_id").alias("active_cards"),
        F.count(F.lit(1)).alias("num_sales"))


def _dated_monthly(sales: DataFrame) -> DataFrame:
    dated = sales.where(F.col("purchase_date").isNotNull()).withColumn(
        "month_start", month_start("purchase_date"))
    return sales_totals(dated, ["month_start"])


def cumulative_monthly_sales(sales: DataFrame) -> DataFrame:
    """Monthly totals in calendar order with running totals.

    The running sums are a window over the monthly aggregate, one row per
    month, so the single window partition stays tiny.
    """
    monthly = _dated_monthly(sales)
    upto = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    dtype = _sum_type(sales)
    running_total = F.sum(F.coalesce(F.col("total_sales"), F.lit(0).cast(dtype))).over(upto)
    return monthly.select("month_start", "total_sales", "num_sales",
                          running_total.cast(dtype).alias("running_total"),
                          F.sum("num_sales").over(upto).alias("running_sales"))


def category_month_growth(sales: DataFrame) -> DataFrame:
    """Month-over-month change of each category's sales amount.

    ``prev_total`` is the total of the immediately preceding calendar month,
    taken from the category's previous row when that is the month before, so a
    gap month gives null rather than an older month.
    """
    dated = sales.where(F.col("purchase_date").isNotNull()).withColumns({
        "category": category_label(), "month_start": month_start("purchase_date")})
    monthly = dated.groupBy("category", "month_start").agg(F.sum(AMOUNT).alias("total_sales"))
    order = Window.partitionBy("category").orderBy("month_start")
    before = F.lag("month_start").over(order) == F.add_months("month_start", -1)
    joined = monthly.withColumn("prev_total", F.when(before, F.lag("total_sales").over(order)))
    growth = F.try_divide((F.col("total_sales") - F.col("prev_total")).cast("double"),
                          F.abs(F.col("prev_total")).cast("double"))
    return joined.select("category", "month_start", "total_sales", "prev_total",
                         F.when(F.col("prev_total") != 0, growth).alias("growth"))


def monthly_sales_spikes(sales: DataFrame, k: float = 2.0) -> DataFrame:
    """Months whose total stands more than ``k`` standard deviations above
    the mean of all months."""
    monthly = _dated_monthly(sales)
    total = F.col("total_sales").cast("double")
    # Mean and deviation over all months, summed in month order so that the
    # floating-point result is the same on every run; one row per month.
    every_month = Window.orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    mean = F.avg(total).over(every_month)
    std = F.stddev_samp(total).over(every_month)
    z = F.when(std != 0, F.try_divide(total - mean, std))
    return (monthly.select("month_start", "total_sales", z.alias("z"))
            .withColumn("spike", F.coalesce(F.col("z") > F.lit(k), F.lit(False))))


def weekday_hour_sales(sales: DataFrame) -> DataFrame:
    """Sales per weekday (1 Monday .. 7 Sunday) and hour of day."""
    dated = sales.where(F.col("purchase_date").isNotNull()).withColumns({
        "weekday": (F.weekday(F.col("purchase_date").cast("date")) + 1).cast("int"),
        "hour": F.hour("purchase_date").cast("int")})
    return dated.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("num_sales"),
                                                F.sum(AMOUNT).alias("total_sales"))


def state_city_rollup(sales: DataFrame) -> DataFrame:
    """Totals per (state, city), per state and overall in one aggregate.

    ``rollup`` computes the three levels from one scan; ``grouping_id`` tells
    a real null state or city from a rolled-up one. The overall row is
    unioned from a global aggregate so that it exists even without sales.
    """
    rolled = sales.rollup("state_id", "city_id").agg(
        F.grouping_id().alias("_level"), F.sum(AMOUNT).alias("total_sales"),
        F.count(F.lit(1)).alias("num_sales"))
    parts = rolled.where(F.col("_level") < 3).select(
        F.when(F.col("_level") == 0, F.lit("city")).otherwise(F.lit("state")).alias("level"),
        "state_id", "city_id", "total_sales", "num_sales")
    overall = sales.agg(F.sum(AMOUNT).alias("total_sales"),
                        F.count(F.lit(1)).alias("num_sales")).select(
        F.lit("all").alias("level"), F.lit(None).cast("int").alias("state_id"),
        F.lit(None).cast("string").alias("city_id"), "total_sales", "num_sales")
    return parts.unionByName(overall)


def merchant_rank_in_city(sales: DataFrame, merchants: DataFrame) -> DataFrame:
    """Every merchant label ranked within its sale city by total sales.

    Uses :func:`tillscope.operators.ranking.rank_within_groups`, so a city
    holding most merchants is ranked by many tasks, not one.
    """
    pairs = labelled_totals(sales, merchants, ["city_id"]).select(
        "city_id", "merchant", "total_sales", "num_sales")
    ranked = rank_within_groups(pairs, ["city_id"],
                                [_desc_total(), F.col("merchant").asc_nulls_last()])
    return ranked.select("city_id", "merchant", "rank", "total_sales", "num_sales")


def top_merchants_by_month(sales: DataFrame, merchants: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` merchant labels with the highest sales in each month."""
    dated = sales.where(F.col("purchase_date").isNotNull()).withColumn(
        "month_start", month_start("purchase_date"))
    totals = labelled_totals(dated, merchants, ["month_start"])
    best = top_n_per_group(totals, ["month_start"],
                           [_desc_total(), F.col("merchant").asc_nulls_last()], n, "rank")
    return best.select("month_start", F.col("rank").cast("int"), "merchant", "total_sales",
                       "num_sales")


def top_merchants_by_state(sales: DataFrame, merchants: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` merchant labels with the highest sales in each sale state."""
    totals = labelled_totals(sales, merchants, ["state_id"])
    best = top_n_per_group(totals, ["state_id"],
                           [_desc_total(), F.col("merchant").asc_nulls_last()], n, "rank")
    return best.select("state_id", F.col("rank").cast("int"), "merchant", "total_sales",
                       "num_sales")


def shared_merchant_labels(sales: DataFrame, merchants: DataFrame) -> DataFrame:
    """Labels carried by two or more distinct merchant keys in the sales."""
    totals = labelled_totals(sales, merchants)
    return (totals.where(F.col("merchant").isNotNull() & (F.col("num_keys") >= 2))
            .select("merchant", "num_keys", "num_sales", "total_sales"))


def unknown_merchant_sales(sales: DataFrame, merchants: DataFrame) -> DataFrame:
    """Sales whose key is null or missing from the merchant list, per key."""
    per_key = sales.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("num_sales"), F.sum(AMOUNT).alias("total_sales"),
        F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"))
    known = merchants.select("merchant_id").where(F.col("merchant_id").isNotNull())
    return per_key.join(known, "merchant_id", "left_anti")


def idle_merchants(merchants: DataFrame, sales: DataFrame) -> DataFrame:
    """Listed merchants with no sale; a null merchant key is always idle."""
    sold = sales.select("merchant_id").where(F.col("merchant_id").isNotNull()).distinct()
    return (merchants.join(sold, "merchant_id", "left_anti")
            .select("merchant_id", "merchant_name", "category", "city_id"))


def enriched_transactions(sales: DataFrame, merchants: DataFrame) -> DataFrame:
    """Every sale with its merchant's name, display labels, month and time.

    A row-level left join to the (key, name) dimension, the one report that
    cannot aggregate first. Merchant keys holding a large share of the sales
    (and null keys) are spread over many tasks by
    :func:`tillscope.operators.joins.skew_safe_left_join`.
    """
    joined = skew_safe_left_join(sales, merchant_names(merchants), ["merchant_id"])
    return joined.select(
        "card_id", "merchant_id", "merchant_name", merchant_label().alias("merchant"),
        "city_id", "state_id", category_label().alias("category"), "purchase_date",
        AMOUNT, "installments", month_label("purchase_date").alias("month"),
        minute_label("purchase_date").alias("hour"))


def range_filtered_sales(sales: DataFrame, lower=Decimal("0.00"),
                         upper=Decimal("10000.00")) -> DataFrame:
    """Sales with an amount inside inclusive bounds (default 0 to 10,000)."""
    return range_filter(sales, AMOUNT, lower, upper)


def decline_rate_by_category(sales: DataFrame) -> DataFrame:
    """Declined payments per category: how many sales were declined
    (``authorized_flag`` 'N'), their share and the amount turned away.

    One aggregate per category label (null labelled); the share is a double,
    the declined amount sums non-null amounts of declined sales.
    """
    declined = F.col("authorized_flag") == "N"
    per_category = (sales.withColumn("category", category_label())
                    .groupBy("category").agg(
                        F.count(F.lit(1)).alias("num_sales"),
                        F.count(F.when(declined, F.lit(1))).alias("declined_sales"),
                        F.sum(F.when(declined, F.col(AMOUNT))).alias("declined_amount")))
    return per_category.select(
        "category", "num_sales", "declined_sales",
        (F.col("declined_sales") / F.col("num_sales")).cast("double").alias("declined_share"),
        "declined_amount")


def repeat_cards_by_merchant(sales: DataFrame, merchants: DataFrame) -> DataFrame:
    """Loyalty per merchant label: distinct paying cards, cards that bought
    there at least twice, and their share.

    Sales are counted per (merchant key, card) first, labelled, then summed
    per (label, card), so the shuffles carry one row per pair and task and a
    busy label is spread by card.
    """
    per_pair = sales.where(F.col("card_id").isNotNull()).groupBy("merchant_id", "card_id").agg(
        F.count(F.lit(1)).alias("_n"))
    labelled = (per_pair.join(merchant_names(merchants), "merchant_id", "left")
                .withColumn("merchant", merchant_label()))
    per_card = labelled.groupBy("merchant", "card_id").agg(F.sum("_n").alias("_n"))
    per_label = per_card.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("num_cards"),
        F.count(F.when(F.col("_n") >= 2, F.lit(1))).alias("repeat_cards"))
    return per_label.select("merchant", "num_cards", "repeat_cards",
                            (F.col("repeat_cards") / F.col("num_cards")).cast("double")
                            .alias("repeat_share"))
