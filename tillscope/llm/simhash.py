"""SimHash near-duplicate detection with pivot distance tables.

A document's fingerprint has one bit per bit of its shingle hashes, set where
more than half of the shingles have it set. Documents are near copies when
their fingerprints differ in few bits, and a group is everything reachable
over such links.

Comparing all fingerprints with each other is quadratic. Fingerprints that
differ in at most ``k`` bits agree in all but ``k`` of any disjoint blocks of
bits, so an equi-join on the blocks they may agree in finds every candidate. The
distance of every fingerprint to many fixed reference fingerprints (pivots) is
computed once. By the triangle inequality the distances of two linked ones to any
pivot differ by at most ``k``, so candidates whose largest difference exceeds it
are discarded, and the survivors are verified on the full fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.operators.components import connected_components
from tillscope.session import checkpointed, saved

BITS = 64
HASH_SEED = 42
PIVOTS = 16
# A distance takes one byte, so a long holds those to eight pivots.
_PACKED = 8
# Sets of blocks that a fingerprint is listed under, at most.
MOST_KEYS = 130
# Sorted neighbours that a fingerprint is compared with before all other candidates.
_NEIGHBOURS = 8
_CHUNK = 1 << 16


def text_fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """The signed 64-bit SimHash of one UTF-8 text.

    A-Z are lower-cased and words are split at ASCII white space. A text with
    fewer words than a shingle is one shingle; one without words has
    fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:len(words) - size] + 1)).tolist()
    stops = ends[size - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(BITS, dtype=np.int64)
    for first in range(0, len(starts), _CHUNK):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                           zip(starts[first:first + _CHUNK], stops[first:first + _CHUNK],
                               strict=True)], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """SimHash of a text column as a signed long; null and wordless texts give 0."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return of(text.cast("binary"))


def _pivots() -> list[int]:
    """The fixed reference fingerprints."""
    return [int(x) for x in np.random.default_rng(64).integers(-2**63, 2**63 - 1, PIVOTS)]


def pivot_distances(fp: Column) -> list[Column]:
    """The distances of ``fp`` to all pivots, eight to a long."""
    distances = [F.bit_count(fp.bitwiseXOR(F.lit(p))).cast("long") for p in _pivots()]
    return [reduce(Column.bitwiseOR, [F.shiftleft(d, 8 * i) for i, d in
                                      enumerate(distances[first:first + _PACKED])])
            for first in range(0, PIVOTS, _PACKED)]


def _may_link(left: list[Column], right: list[Column], max_bits: int) -> Column:
    """Whether no pivot tells two fingerprints apart, from their packed distances."""
    def distance(packed: Column, i: int) -> Column:
        return F.shiftright(packed, 8 * i).bitwiseAND(F.lit(127))
    return reduce(Column.__and__, [F.abs(distance(a, i) - distance(b, i)) <= max_bits
                                   for a, b in zip(left, right, strict=True)
                                   for i in range(_PACKED)])


def block_count(fingerprints: int, max_bits: int) -> int:
    """Blocks to cut a fingerprint into, at least ``max_bits`` + 1.

    More blocks mean longer keys, which fewer unrelated fingerprints share, but
    also more of them. The fewest are taken for which a key is shared by less
    than one unrelated fingerprint on average, within MOST_KEYS.
    """
    blocks = max_bits + 1
    while (blocks < BITS and comb(blocks + 1, max_bits) <= MOST_KEYS
           and fingerprints > 2 ** (BITS * (blocks - max_bits) / blocks)):
        blocks += 1
    return blocks


def _block_keys(fp: Column, blocks: int, max_bits: int) -> Column:
    """A key for every set of blocks that linked fingerprints may agree in."""
    masks = [sum(1 << int(b) for b in part) for part in np.array_split(np.arange(BITS), blocks)]
    agreeing = [sum(chosen) for chosen in combinations(masks, blocks - max_bits)]
    return F.array(*[F.xxhash64(F.lit(i), fp.bitwiseAND(F.lit(m - 2**64 if m >= 2**63 else m)))
                     for i, m in enumerate(agreeing)])


def _neighbour_links(listed: DataFrame, max_bits: int) -> DataFrame:
    """A link (src, dst) from each listed fingerprint to the nearest linked one before it.

    Ranges of keys and fingerprints are sorted apart, so a frequent key is spread
    over tasks. Neighbours in different ranges or batches are not compared.
    """
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            key, fp, node = (batch[c].to_numpy() for c in ("key", "fp", "node"))
            found = np.zeros(len(batch), dtype=np.int64)
            for step in range(_NEIGHBOURS, 0, -1):
                near = ((key[step:] == key[:-step])
                        & (np.bitwise_count((fp[step:] ^ fp[:-step]).view(np.uint64)) <= max_bits))
                found[step:][near] = step
            src = np.flatnonzero(found)
            yield pd.DataFrame({"src": node[src], "dst": node[src - found[src]]}).drop_duplicates()

    return (listed.repartitionByRange("key", "fp").sortWithinPartitions("key", "fp")
            .mapInPandas(link, "src long, dst long").distinct())


def linked_fingerprints(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links (src, dst) that connect every two of ``nodes`` within ``max_bits``.

    ``nodes`` holds distinct fingerprints ``fp`` with a long ``node`` each. In
    a dense group of near copies almost all pairs are linked, so listing them
    all would grow with the square of the group. First each fingerprint is
    compared with its sorted neighbours under every key, which joins a dense
    group with few links. What is connected then is one part. A key whose
    fingerprints are all in one part has no link to add; under the others, every
    fingerprint outside the key's largest part is compared with those of other parts.
    """
    blocks = block_count(nodes.count(), max_bits)

    def listed(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.select(*columns, F.explode(_block_keys(F.col("fp"), blocks, max_bits))
                           .alias("key"))

    first = checkpointed(connected_components(
        checkpointed(_neighbour_links(listed(nodes, "node", "fp"), max_bits))))

    placed = checkpointed(nodes.join(first, "node", "left").select(
        "fp", F.coalesce("component", "node").alias("part"),
        *[c.alias(f"d{i}") for i, c in enumerate(pivot_distances(F.col("fp")))]))
    mixed = (listed(placed, "part").groupBy("key", "part").agg(F.count("*").alias("n"))
             .groupBy("key").agg(F.max(F.struct("n", "part"))["part"].alias("largest"),
                                 F.count("*").alias("parts")).where("parts > 1"))
    distances = [c for c in placed.columns if c.startswith("d")]
    open_rows = saved(listed(placed, *placed.columns).join(mixed.select("key", "largest"), "key"),
                      "open-keys")
    a, b = open_rows.where("part <> largest").alias("a"), open_rows.alias("b")
    once = (F.col("b.part") == F.col("b.largest")) | (F.col("a.fp") < F.col("b.fp"))
    missing = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.part") != F.col("b.part"))
                     & once & _may_link([F.col(f"a.{d}") for d in distances],
                                        [F.col(f"b.{d}") for d in distances], max_bits)
                     & (F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_bits))
    return (missing.select(F.col("a.part").alias("src"), F.col("b.part").alias("dst")).distinct()
            .unionByName(first.select(F.col("node").alias("src"),
                                      F.col("component").alias("dst"))))


def near_copy_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is 16 lowercase hexadecimal digits and ``component_id`` the
    smallest id reachable over fingerprints that differ in at most ``max_bits``
    bits. Null, empty and wordless texts have fingerprint zero, which links
    like any other. A row without an id takes the group of its fingerprint.
    """
    prints = checkpointed(docs.select(
        F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fp")))
    nodes = checkpointed(prints.groupBy("fp").agg(F.min("id").cast("long").alias("node"))
                         .where("node is not null"))
    united = connected_components(linked_fingerprints(nodes, max_bits))
    groups = nodes.join(united, "node", "left").select(
        F.col("fp").alias("_fp"), F.coalesce("component", "node").alias("component_id"))
    return (prints.join(groups, prints["fp"] == groups["_fp"], "left")
            .select(F.col("id").alias(id_col),
                    F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))
