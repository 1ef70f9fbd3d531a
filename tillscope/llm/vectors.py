"""Near-duplicate embeddings with a forest of random-projection trees.

Each tree splits the vectors recursively at the median of a random projection.
Vectors close to a split go to both sides, so close pairs are rarely separated,
and a pair missed by one tree is met in another. Vectors are compared only
within leaves; every link found there has been verified, and linked vectors are
united. Exact copies are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.operators.components import connected_components
from tillscope.session import saved

# Splits are fitted on vectors with at most this many components together; every vector is indexed.
FIT_VALUES = 1 << 22
# A comparison task holds at most two tiles of this many vectors.
TILE_ROWS = 2048


def _usable(vector: Column) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken & F.exists(vector, lambda x: x != 0), F.lit(False))


class Forest:
    """Random directions and the split value of every node, per tree."""

    def __init__(self, sample: np.ndarray, trees: int, depth: int, margin: float, seed: int):
        rng = np.random.default_rng(seed)
        width = sample.shape[1] if len(sample) else 1
        self.depth, self.margin = depth, margin
        self.directions = rng.normal(size=(trees, max(depth, 1), width))
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        self.splits = np.zeros((trees, 2 ** depth))
        for tree in range(trees):
            places = np.zeros(len(sample), dtype=np.int64)
            for level in range(depth):
                heights = sample @ self.directions[tree, level]
                order = np.lexsort((heights, places))
                nodes, starts, counts = np.unique(places[order], return_index=True,
                                                  return_counts=True)
                first = 2 ** level
                self.splits[tree, first:2 * first] = np.median(heights)
                well_known = counts >= 16
                middle = order[starts + counts // 2]
                self.splits[tree, first + nodes[well_known]] = heights[middle][well_known]
                places = places * 2 + (heights > self.splits[tree, first + places])

    def leaves(self, vectors: np.ndarray, tree: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) of unit ``vectors``; a row near splits is in several leaves."""
        rows = np.arange(len(vectors))
        places = np.zeros(len(vectors), dtype=np.int64)
        for level in range(self.depth):
            heights = (vectors @ self.directions[tree, level])[rows]
            split = self.splits[tree, 2 ** level + places]
            left, right = heights <= split + self.margin, heights > split - self.margin
            rows = np.concatenate([rows[left], rows[right]])
            places = np.concatenate([places[left] * 2, places[right] * 2 + 1])
        return rows, places


def _units(vectors: pd.Series) -> np.ndarray:
    stacked = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    stacked /= np.abs(stacked).max(axis=1, keepdims=True)
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)


def split_margin(width: int, min_cosine: float, spill: float) -> float:
    """How near a split a unit vector goes to both sides.

    Linked vectors are at most sqrt(2 - 2 * min_cosine) apart, and their heights
    on a random direction differ by about 1 / sqrt(width) of that.
    """
    return spill * math.sqrt(max(2 - 2 * min_cosine, 0) / width)


def _plant(vectors: DataFrame, trees: int, leaf_rows: int, min_cosine: float, spill: float,
           seed: int) -> dict[int, Forest]:
    """A forest for each vector length, deep enough for the most frequent label."""
    sizes = (vectors.groupBy("width", "label").agg(F.count("*").alias("n"))
             .groupBy("width").agg(F.max("n").alias("n")).collect())
    forests = {}
    for size in sizes:
        sample = (vectors.where(F.col("width") == size["width"]).select("node", "vector")
                  .orderBy(F.xxhash64("node"), "node").limit(FIT_VALUES // size["width"])
                  .toPandas())
        depth = max(int(np.ceil(np.log2(size["n"] / leaf_rows))), 0)
        forests[size["width"]] = Forest(_units(sample["vector"]), trees, depth,
                                        split_margin(size["width"], min_cosine, spill), seed)
    return forests


def _assign(vectors: DataFrame, forests: dict[int, Forest], trees: int) -> DataFrame:
    """(node, part) with every leaf of every vector; leaves of labels are apart."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, rows in batch.groupby("width"):
                units, nodes = _units(rows["vector"]), rows["node"].to_numpy()
                labels = rows["label"].to_numpy()
                for tree in range(trees):
                    at, leaf = forests[width].leaves(units, tree)
                    yield pd.DataFrame({"node": nodes[at], "label": labels[at], "width": width,
                                        "tree": tree, "leaf": leaf})

    placed = vectors.select("node", "label", "width", "vector").mapInPandas(
        place, "node long, label string, width int, tree int, leaf long")
    return placed.select("node", F.concat_ws("/", "width", "tree", "leaf", "label").alias("part"))


def _compare(members: DataFrame, vectors: DataFrame,
             compare: Callable[..., pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``compare`` to every pair of tiles of every part in ``members`` (node, part).

    A part of any size is cut into tiles of about TILE_ROWS, so no task holds
    more than two of them.
    """
    tiles = F.ceil(F.col("n") / TILE_ROWS).cast("int")
    sizes = (members.groupBy("part").agg(F.count("*").alias("n")).where("n > 1")
             .select("part", tiles.alias("tiles")))
    tiled = (members.join(sizes, "part")
             .withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("node", "part", "tile", F.least("tile", "other").alias("low"),
                     F.greatest("tile", "other").alias("high")))

    def one(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node", ignore_index=True)
        units = _units(rows["vector"])
        first = (rows["tile"] == key[1]).to_numpy()
        second = (rows["tile"] == key[2]).to_numpy()
        return compare(rows, units, np.flatnonzero(first), np.flatnonzero(second))

    return (tiled.join(vectors.select("node", "copies", "vector"), "node")
            .groupBy("part", "low", "high").applyInPandas(one, schema))


def _spanning_links(min_cosine: float) -> Callable[..., pd.DataFrame]:
    """Links that connect what is linked between two tiles, one less than its size."""
    def links(rows: pd.DataFrame, units: np.ndarray, a: np.ndarray, b: np.ndarray,
              ) -> pd.DataFrame:
        near = units[a] @ units[b].T >= min_cosine
        linked = np.zeros((len(rows), len(rows)), dtype=bool)
        linked[np.ix_(a, b)] = near
        linked |= linked.T
        np.fill_diagonal(linked, False)
        left = linked.any(axis=1)
        found: list[tuple[int, int]] = []
        for start in np.flatnonzero(left):
            if not left[start]:
                continue
            reached = np.zeros(len(rows), dtype=bool)
            edge = np.array([start])
            while len(edge):
                reached[edge] = True
                edge = np.flatnonzero(linked[edge].any(axis=0) & ~reached)
            left &= ~reached
            reached[start] = False
            found += [(start, x) for x in np.flatnonzero(reached)]
        nodes = rows["node"].to_numpy()
        ends = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pd.DataFrame({"src": nodes[ends[:, 0]], "dst": nodes[ends[:, 1]]})
    return links


def _link_counts(min_cosine: float) -> Callable[..., pd.DataFrame]:
    """Vectors linked to each row across two tiles, copies counted."""
    def counts(rows: pd.DataFrame, units: np.ndarray, a: np.ndarray, b: np.ndarray,
               ) -> pd.DataFrame:
        near = units[a] @ units[b].T >= min_cosine
        copies = rows["copies"].to_numpy()
        total = np.zeros(len(rows), dtype=np.int64)
        if np.array_equal(a, b):
            np.fill_diagonal(near, False)
            total[a] = near @ copies[b]
        else:
            total[a] = near @ copies[b]
            total[b] = near.T @ copies[a]
        return pd.DataFrame({"node": rows["node"], "n": total})
    return counts


def near_duplicate_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", min_cosine: float = 0.98, trees: int = 4,
                           leaf_rows: int = 256, spill: float = 0.5, seed: int = 11,
                           ) -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``df``.

    Rows link when their labels and vector lengths are equal and the cosine is
    at least ``min_cosine``. Rows with a null label or an unusable vector (null,
    zero, or with null or non-finite components) link with nothing. ``n_links``
    counts the other rows linked directly and ``component_id`` is the smallest
    id reachable. ``spill`` widens the zone around a split from which vectors go
    to both sides, see :func:`split_margin`.
    """
    vector = F.col(vector_col)
    usable = F.col(label_col).isNotNull() & _usable(vector)
    rows = df.select(F.col(id_col).alias("id"),
                     F.when(usable, F.col(label_col).cast("string")).alias("label"),
                     F.when(usable, vector.cast("array<double>")).alias("vector"))
    vectors = saved(rows.where("label is not null and id is not null").groupBy("label", "vector")
                    .agg(F.min("id").cast("long").alias("node"), F.count("*").alias("copies"))
                    .withColumn("width", F.size("vector")), "vectors")

    forests = _plant(vectors, trees, leaf_rows, min_cosine, spill, seed)
    leaves = saved(_assign(vectors, forests, trees), "leaves")
    found = saved(_compare(leaves, vectors, _spanning_links(min_cosine), "src long, dst long"),
                  "links")
    united = saved(connected_components(found), "united")

    members = united.select("node", F.col("component").cast("string").alias("part"))
    counted = (_compare(members, vectors, _link_counts(min_cosine), "node long, n long")
               .groupBy("node").agg(F.sum("n").alias("n")))
    classes = (vectors.join(united, "node", "left").join(counted, "node", "left")
               .select(F.col("label").alias("_label"), F.col("vector").alias("_vector"),
                       F.coalesce("component", "node").alias("_component"),
                       (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("_links")))
    same = (rows["label"] == classes["_label"]) & (rows["vector"] == classes["_vector"])
    component = F.when(F.col("id").isNotNull(), F.coalesce("_component", F.col("id").cast("long")))
    return rows.join(classes, same, "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("id").isNotNull(), F.coalesce("_links", F.lit(0))).otherwise(0)
        .cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
