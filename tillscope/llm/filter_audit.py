"""How filters overlap: what each removes, in every order they can run in.

For each part of a corpus and each filter the ids of failing documents are kept
as sorted lists, cut into ranges of ids. Set differences and unions of these
lists give the documents that a filter still removes after any others; their
sizes add up over the ranges. Texts are read once, to build the lists.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.llm.tables import range_bucket
from tillscope.session import saved

# Documents whose ids one range of lists covers, about.
RANGE_ROWS = 1 << 18


def has_earlier_copy(rows: DataFrame, digest: str = "digest") -> DataFrame:
    """``rows`` (with ``id``) plus ``copy``: whether a smaller id has the same ``digest``.

    The smallest id of each digest is found first and then matched by id, so a
    text that fills a large share of the rows is never gathered in one task.
    """
    first = rows.groupBy(digest).agg(F.min("id").alias("_first")).select("_first").distinct()
    return (rows.join(first, rows["id"] == first["_first"], "left")
            .withColumn("copy", F.col("_first").isNull()).drop("_first"))


def failing_ids(rows: DataFrame, tests: Sequence[str]) -> DataFrame:
    """(part, n_docs, lists): for each part and range of ids, one sorted id list per test.

    ``rows`` has ``id``, ``part`` and a boolean column for every test; null
    counts as false. An id that repeats within a part counts once and is listed
    if any of its rows is. Rows without an id cannot be listed and are left out.
    """
    rows = rows.where("id is not null")
    ranges = range_bucket(rows, "id", rows.count() // RANGE_ROWS + 2)
    lists = [F.array_sort(F.collect_set(F.when(F.col(t), F.col("id")))) for t in tests]
    return (rows.groupBy(F.coalesce("part", F.lit("")).alias("part"), ranges.alias("range"))
            .agg(F.size(F.collect_set("id")).alias("n_docs"), F.array(*lists).alias("lists"))
            .drop("range"))


def _within(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the sorted ``ids`` are in the sorted ``others``.

    The shorter list is looked up in the longer one, so long runs without a
    match are jumped over.
    """
    if not len(ids) or not len(others):
        return np.zeros(len(ids), dtype=bool)
    if len(ids) <= len(others):
        at = np.searchsorted(others, ids)
        return others[np.minimum(at, len(others) - 1)] == ids
    found = np.zeros(len(ids), dtype=bool)
    at = np.minimum(np.searchsorted(ids, others), len(ids) - 1)
    found[at[ids[at] == others]] = True
    return found


def _removals(lists: Sequence[np.ndarray], filters: int) -> Iterator[tuple[int, ...]]:
    """(filter, filters before as bits, removed before, removed, then removed per mark)."""
    failing, marks = lists[:filters], lists[filters:]
    gone = {0: np.array([], dtype=np.int64)}
    for before in range(2 ** filters):
        for i, ids in enumerate(failing):
            if before >> i & 1:
                continue
            new = ids[~_within(ids, gone[before])]
            after = before | 1 << i
            if after not in gone:
                gone[after] = np.insert(gone[before], np.searchsorted(gone[before], new), new)
            yield (i, before, len(gone[before]), len(new),
                   *(int(_within(new, mark).sum()) for mark in marks))


def audit_filters(lists: DataFrame, filters: Sequence[str], marks: Sequence[str] = ()) -> DataFrame:
    """What every filter does at every step of every order, per part.

    ``lists`` comes from :func:`failing_ids` with the tests ``filters`` (names of
    one letter) and then ``marks``. One row per part, ``filter_order`` and ``step``:

    kept, removed   documents left after the step and removed by it
    redundant       failing, but removed by an earlier step
    unique_fails    failing this filter and no other
    <mark>_lost     removed documents that are in the mark's list
    shapley         removed by the filter, summed over all orders

    An empty table gives no rows; a part without failing documents gives zeros.
    """
    count = len(filters)
    counts = ["n_docs", "gone", "removed", *[f"{m}_lost" for m in marks]]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, n_docs, ids in zip(batch["part"], batch["n_docs"], batch["lists"]):
                rows = [(part, i, before, n_docs, *sizes) for i, before, *sizes
                        in _removals([np.asarray(x, dtype=np.int64) for x in ids], count)]
                yield pd.DataFrame(rows, columns=["part", "filter", "before", *counts])

    schema = "part string, filter int, before int, " + ", ".join(f"{c} long" for c in counts)
    sizes = (lists.mapInPandas(measure, schema).groupBy("part", "filter", "before")
             .agg(*[F.sum(c).alias(c) for c in counts]))

    one_filter = Window.partitionBy("part", "filter")
    preceding = F.bit_count("before")
    sizes = sizes.withColumns({
        "fails": F.max(F.when(preceding == 0, F.col("removed"))).over(one_filter),
        "unique_fails": F.max(F.when(preceding == count - 1, F.col("removed")))
        .over(one_filter),
        "shapley": F.sum(F.col("removed") * _orders_with(count)).over(one_filter)})

    steps = [("".join(filters[i] for i in order), step + 1, i, sum(1 << j for j in order[:step]))
             for order in permutations(range(count)) for step, i in enumerate(order)]
    orders = lists.sparkSession.createDataFrame(
        steps, "filter_order string, step int, filter int, before int")
    return sizes.join(F.broadcast(orders), ["filter", "before"]).select(
        "part", "filter_order", "step",
        (F.col("n_docs") - F.col("gone") - F.col("removed")).alias("kept"), "removed",
        (F.col("fails") - F.col("removed")).alias("redundant"), "unique_fails",
        *[f"{m}_lost" for m in marks], "shapley")


def _orders_with(count: int) -> Column:
    """In how many orders exactly the filters in ``before`` precede a given one."""
    ways = [factorial(n) * factorial(count - 1 - n) for n in range(count)]
    return F.element_at(F.array(*map(F.lit, ways)), F.bit_count("before") + 1)


def audit_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                text_col: str = "text", part_col: str = "source") -> DataFrame:
    """The audit of five text filters over every part of ``docs``.

    A: under 200 words; B: under half of the words distinct; C: over 2% capital
    letters A-Z; D: holds one of ``#$%&*|``; E: same text as a smaller id. Words
    are runs of characters other than ASCII white space. A null text counts as
    empty, a null part as ''. ``labels`` (id, quality, toxic) marks good and toxic
    documents; documents without a label are neither.
    """
    text = F.coalesce(text_col, F.lit(""))
    words = F.filter(F.split("text", r"[ \t-\r]+"), lambda w: w != "")
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    tests = saved(
        docs.select(F.col(id_col).alias("id"), F.col(part_col).alias("part"), text.alias("text"))
        .withColumn("words", words)
        .select("id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
                (F.size("words") < 200).alias("A"),
                (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("B"),
                (100 * capitals > 2 * F.length("text")).alias("C"),
                F.col("text").rlike(r"[#$%&*|]").alias("D")), "text-tests")
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = has_earlier_copy(tests).withColumnRenamed("copy", "E").join(marks, "id", "left")
    rows = saved(rows.drop("digest"), "failures")
    lists = saved(failing_ids(rows, [*"ABCDE", "good", "toxic"]), "failing-ids")
    return audit_filters(lists, "ABCDE", ("good", "toxic"))
