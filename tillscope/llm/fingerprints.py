"""Document fingerprints that add up: a homomorphic multiset hash.

A text is a multiset of passages. Each passage is hashed to a wide vector and
a text's fingerprint is the sum of its passages' vectors modulo powers of two.
The order of passages does not matter, and a fingerprint follows an edit by
adding and subtracting the passages that changed. Equal texts have equal
fingerprints, and the angle between two fingerprints tells what share of the
passages the texts have in common.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.llm.tables import range_bucket
from tillscope.session import saved

# A fingerprint is an array of longs. Each holds four counters of 16 bits, and
# each counter counts the passages that have a certain hash bit set. The last
# long counts all passages.
HASHES = 2
_STEPS = 16
_FIELDS = (0, 16, 32, 48)
_MASK = 0x0001000100010001
COUNTERS = HASHES * _STEPS * len(_FIELDS)

# Passages are lines cut after their sentences, also where no space follows these.
_PASSAGE_END = r"(?<=[.!?])\s+|(?<=[。！？।؟۔])\s*|\s*\n\s*"
# A passage of more characters is cut again, after one word in WORDS on average.
LONG_PASSAGE = 40
WORDS = 4


def _passages(text: Column) -> Column:
    sentences = F.split(F.coalesce(text, F.lit("")), _PASSAGE_END)
    pieces = F.transform(sentences, lambda s: F.when(F.length(s) > LONG_PASSAGE, _cut(s))
                         .otherwise(F.array(s)))
    return F.filter(F.flatten(pieces), lambda p: p != "")


def _cut(sentence: Column) -> Column:
    """Pieces of a sentence that end at words chosen by their hash.

    The words themselves decide, so an edit moves no cut in the rest of the text.
    """
    def ended(word: Column) -> Column:
        last = F.pmod(F.xxhash64(word), F.lit(WORDS)) == 0
        return F.concat(word, F.when(last, "\n").otherwise(" "))
    return F.split(F.array_join(F.transform(F.split(sentence, r"\s+"), ended), ""), "\n")


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column; null and empty texts have all counters zero."""
    names = [f"hash{i}" for i in range(HASHES)]
    hashes = F.transform(_passages(text), lambda p: F.struct(
        *[F.xxhash64(p, F.lit(i)).alias(name) for i, name in enumerate(names)]))
    shifts = F.array(*[F.lit(s) for s in range(_STEPS)])
    none = F.lit(0).cast("long")
    zero = F.struct(*[F.array(*[none] * _STEPS).alias(name) for name in names],
                    none.alias("passages"))

    def counted(sums: Column, value: Column) -> Column:
        return F.zip_with(sums, shifts, lambda t, s: t + _bits(value, s))

    # Passages are counted on the way: a second use of them would cut the text again.
    return F.aggregate(
        hashes, zero,
        lambda total, passage: F.struct(
            *[counted(total[name], passage[name]).alias(name) for name in names],
            (total["passages"] + 1).alias("passages")),
        lambda total: F.concat(*[total[name] for name in names], F.array(total["passages"])))


def _bits(value: Column, shift: Column) -> Column:
    return F.call_function("shiftrightunsigned", value, shift).bitwiseAND(F.lit(_MASK))


def add_fingerprints(a: Column, b: Column) -> Column:
    """Fingerprint of both texts' passages together."""
    return F.zip_with(a, b, lambda x, y: x + y)


def subtract_fingerprints(a: Column, b: Column) -> Column:
    """Fingerprint of a text after removing the passages of ``b``."""
    return F.zip_with(a, b, lambda x, y: x - y)


def _dot(a: Column, b: Column) -> Column:
    """Sum over all counters of the product of two fingerprints' counts."""
    def product(x: Column, y: Column) -> Column:
        return reduce(Column.__add__, [
            F.shiftrightunsigned(x, f).bitwiseAND(F.lit(0xFFFF))
            * F.shiftrightunsigned(y, f).bitwiseAND(F.lit(0xFFFF)) for f in _FIELDS])
    size = HASHES * _STEPS
    return F.aggregate(F.zip_with(F.slice(a, 1, size), F.slice(b, 1, size), product),
                       F.lit(0).cast("long"), lambda total, x: total + x).cast("double")


def _sum(value: Column) -> Column:
    """Sum of all counters."""
    pairs = F.aggregate(F.slice(value, 1, HASHES * _STEPS), F.lit(0).cast("long"),
                        lambda total, x: total + x.bitwiseAND(F.lit(0x0000FFFF0000FFFF))
                        + F.shiftrightunsigned(x, 16).bitwiseAND(F.lit(0x0000FFFF0000FFFF)))
    return (pairs.bitwiseAND(F.lit(0xFFFFFFFF)) + F.shiftrightunsigned(pairs, 32)).cast("double")


def moments(value: Column) -> Column:
    """What ``likeness`` needs of one fingerprint; compute it once per fingerprint."""
    return F.struct(_sum(value).alias("sum"), _dot(value, value).alias("square"))


def likeness(a: Column, b: Column, a_moments: Column, b_moments: Column) -> Column:
    """Estimated share of passages that two fingerprinted texts have in common, 0 to 1.

    A counter of a text with n passages deviates from chance by 2 x - n; the
    likeness is the product of two texts' deviations over the mean of their
    squares. 1 for equal fingerprints, also of two texts without passages. The
    standard error is about 1 / sqrt(COUNTERS).
    """
    def deviations(dot: Column, n: Column, m: Column, x: Column, y: Column) -> Column:
        return dot * 4 - m * x * 2 - n * y * 2 + n * m * COUNTERS

    n, m = (v[HASHES * _STEPS].cast("double") for v in (a, b))
    x, y = a_moments["sum"], b_moments["sum"]
    both = (deviations(a_moments["square"], n, n, x, x)
            + deviations(b_moments["square"], m, m, y, y))
    share = F.when(both > 0, deviations(_dot(a, b), n, m, x, y) * 2 / both).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)))


def fingerprint_hex(value: Column) -> Column:
    """A fingerprint as lowercase hexadecimal text of fixed length."""
    return F.lower(F.array_join(F.transform(value, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def with_next(docs: DataFrame, id_col: str, columns: Mapping[str, Column], buckets: int,
              ) -> DataFrame:
    """The id, ``columns`` and, as ``next_<name>``, those of the next row in descending id order.

    The last row is followed by the first. Rows of equal id are ordered by
    ``columns`` and rows without an id come last. The rows are dealt to ranges
    of ids, each with a copy of the row that follows it, so that every
    range is ordered by a task of its own.
    """
    placed = docs.withColumn("_range", range_bucket(docs.select(id_col), id_col, buckets))
    heads = placed.groupBy("_range").agg(F.max(id_col).alias("_head"))
    after = saved(heads.select(
        F.coalesce(F.lag("_head").over(Window.orderBy("_range")),
                   F.max("_head").over(Window.partitionBy())).alias("_head"),
        F.col("_range").alias("_to")), "heads")
    copies = (docs.join(after, docs[id_col].eqNullSafe(after["_head"])).drop("_head")
              .withColumnRenamed("_to", "_range"))
    rows = (placed.withColumn("_copy", F.lit(0)).unionByName(copies.withColumn("_copy", F.lit(1)))
            .select(id_col, "_range", "_copy", *[c.alias(name) for name, c in columns.items()]))
    follow = Window.partitionBy("_range").orderBy(
        "_copy", F.col(id_col).desc_nulls_last(), *columns)
    return (rows.select("*", *[F.lead(c).over(follow).alias(f"next_{c}") for c in columns])
            .where("_copy = 0").drop("_copy", "_range"))
