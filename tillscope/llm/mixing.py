"""Mixing sources to target weights by iterative proportional fitting.

Documents fall into cells of equal source, language and topic. The cells' token
weights are scaled to each dimension's target shares in turn until all of them
hold at once; this keeps the cells as close to the corpus as the targets allow.
Each document is then sampled with its cell's calibrated probability.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.session import checkpointed, saved

# What a text contains: (name, literals, pattern). A text has the topic when it
# holds one of the literals and, where there is one, matches the pattern. Almost
# all texts are settled by the literals, which are found much faster.
TOPICS = (
    ("licence", ("Licensed under", "All rights reserved", "Copyright"), None),
    ("credentials", ("=", ":"), r"(?i)(token|password|secret|key) *[=:] *\S{8,}"),
    ("contact", ("@",), r"[\w.]@[\w-]+\.\w"),
    ("table", (" | ",), None),
)


def topic(text: Column, topics: Sequence[tuple[str, Sequence[str], str | None]] = TOPICS) -> Column:
    """Name of the first topic that a text has, else ``prose``."""
    names = []
    for name, literals, pattern in topics:
        found = reduce(Column.__or__, [text.contains(part) for part in literals])
        names.append(F.when(found & text.rlike(pattern) if pattern else found, name))
    return F.coalesce(*names, F.lit("prose"))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _targets(cells: DataFrame, dim: str, given: Mapping[str | None, float] | None,
             exponent: float) -> DataFrame:
    """(dim, share) of every value of one dimension, summing to one."""
    sizes = cells.groupBy(F.col(dim).alias("_value")).agg(F.sum("_tokens").alias("_size"))
    if given is None:
        raw = F.pow(F.col("_size").cast("double"), exponent)
    else:
        raw = reduce(lambda rest, item: F.when(F.col("_value").eqNullSafe(item[0]),
                                               float(item[1])).otherwise(rest),
                     given.items(), F.lit(0.0))
    weighted = checkpointed(sizes.select("_value", raw.alias("_raw")))
    total = weighted.agg(F.sum("_raw")).first()[0] or 1.0
    return weighted.select("_value", (F.col("_raw") / total).alias("_share"))


def sampling_rates(docs: DataFrame, dims: Sequence[str], tokens: str,
                   targets: Mapping[str, Mapping[str | None, float]] | None = None,
                   exponent: float = 0.7, share: float = 0.5, tolerance: float = 1e-3,
                   max_rounds: int = 50) -> DataFrame:
    """(*dims, rate) for every cell of ``docs``.

    ``targets`` gives shares per value of a dimension; values not named get
    none. A dimension without targets aims at its corpus shares raised to
    ``exponent``, which lifts small values. Null is a value like any other.
    The sample is expected to hold ``share`` of the tokens. A cell that would
    need more tokens than it has is taken whole and the others make up for it.
    When targets contradict each other the weights after ``max_rounds`` are used.
    """
    cells = docs.groupBy(*dims).agg(F.sum(tokens).alias("_tokens")).where("_tokens > 0")
    cells = checkpointed(cells.withColumn("_weight", F.col("_tokens").cast("double")))
    for i, dim in enumerate(dims):
        shares = _targets(cells, dim, (targets or {}).get(dim), exponent)
        cells = (cells.join(shares, cells[dim].eqNullSafe(shares["_value"]))
                 .drop("_value").withColumnRenamed("_share", f"_share{i}"))
    cells = checkpointed(cells.where(reduce(Column.__and__, [
        F.col(f"_share{i}") > 0 for i in range(len(dims))])))

    for _ in range(max_rounds):
        for i, dim in enumerate(dims):
            held = F.sum("_weight").over(Window.partitionBy(dim))
            cells = (cells.withColumn(f"_off{i}", F.abs(held / F.col(f"_share{i}") - 1))
                     .withColumn("_weight", F.col("_weight") * F.col(f"_share{i}") / held))
        cells = checkpointed(cells)
        off = cells.agg(F.max(F.greatest(*[F.col(f"_off{i}") for i in range(len(dims))])
                              if len(dims) > 1 else F.col("_off0"))).first()[0]
        if off is None or off <= tolerance:
            break
    wanted = F.col("_weight") / F.col("_tokens")
    scale, total = 0.0, F.sum("_tokens") * share
    while True:
        whole = wanted * scale >= 1
        found = cells.agg((total - F.coalesce(F.sum(F.when(whole, F.col("_tokens"))), F.lit(0)))
                          / F.sum(F.when(~whole, F.col("_weight")))).first()[0]
        if found is None or found <= scale * (1 + tolerance):
            break
        scale = found
    rate = F.least(wanted * scale, F.lit(1.0))
    return saved(cells.select(*dims, rate.alias("rate")), "rates")


def sample_mix(docs: DataFrame, dims: Sequence[str], tokens: str, id_col: str, seed: int = 7,
               **fitting: object) -> DataFrame:
    """``docs`` with columns ``rate`` and ``sampled``.

    The draw is a hash of the id, so a rerun takes the same documents and
    equal ids are decided alike. Documents without tokens or outside the
    targets have rate 0.
    """
    rates = sampling_rates(docs, dims, tokens, **fitting).toDF(
        *[f"_cell{i}" for i in range(len(dims))], "_rate")
    same = reduce(Column.__and__, [docs[d].eqNullSafe(rates[f"_cell{i}"])
                                   for i, d in enumerate(dims)])
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) / F.lit(float(1 << 53))
    rate = F.when(F.col(tokens) > 0, F.coalesce("_rate", F.lit(0.0))).otherwise(0.0)
    return (docs.join(rates, same, "left").withColumn("rate", rate)
            .withColumn("sampled", draw < F.col("rate")).select(*docs.columns, "rate", "sampled"))
