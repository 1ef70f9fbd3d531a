"""Exact search for the vectors with the largest inner products.

An impact-ordered index: the components of the vectors are postings, kept in
segments by their quantised size. Segments are processed from the largest
impacts down, each adding to the scores of all vectors. What the segments left
out can still add is bounded by the length of the unread rest, so a vector whose
score cannot reach a query's k-th best any more is out. Reading stops once few
vectors are left; these are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.llm.integer_vectors import finite_vectors, integers

# Components that a task holds of the index, and of the queries it answers.
INDEX_VALUES = 1 << 20
QUERY_VALUES = 1 << 20
# Scores kept at once while segments are processed, and pairs scored exactly at once.
SCORES = 1 << 21
PAIRS = 1 << 16
# Reading on costs more than scoring this share of the vectors exactly.
FEW = 0.01


class ImpactIndex:
    """Posting segments of integer ``vectors``, from the largest impacts down.

    A component's impact is its number of binary digits; one segment holds all
    components of equal impact.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        sizes = np.abs(vectors)
        unread = vectors.astype(np.float64)
        # Rounding of the scores is far below a billionth of the vector's length.
        rounding = 1e-9 * np.linalg.norm(unread, axis=1)
        self.segments = []
        for digits in reversed(range(int(sizes.max(initial=0)).bit_length())):
            segment = np.where(sizes >= 1 << digits, unread, 0.0)
            unread -= segment
            self.segments.append((segment.T, np.linalg.norm(unread, axis=1) + rounding))

    def possible(self, queries: np.ndarray, own: np.ndarray, k: int,
                 ) -> tuple[np.ndarray, np.ndarray]:
        """(query, vector) pairs that include the ``k`` best of every query.

        ``own`` marks pairs that take no part.
        """
        queries = queries.astype(np.float64)
        length = np.linalg.norm(queries, axis=1)[:, None]
        scores = np.where(own, -np.inf, 0.0)
        left = ~own
        for segment, rest in self.segments:
            scores += queries @ segment
            if k < scores.shape[1]:
                slack = length * rest
                least = np.partition(scores - slack, -k, axis=1)[:, -k, None]
                left = (scores + slack >= least) & ~own
                if left.mean() <= FEW:
                    break
        return np.nonzero(left)

    def best(self, queries: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int,
             ) -> Iterator[pd.DataFrame]:
        """The ``k`` best (query_id, vec_id, score) of every query, ties to the smaller id."""
        step = max(SCORES // len(ids), 1)
        for start in range(0, len(queries), step):
            some, some_ids = queries[start:start + step], query_ids[start:start + step]
            at, found = self.possible(some, some_ids[:, None] == ids, k)
            score = np.zeros(len(at), dtype=np.int64)
            for first in range(0, len(at), PAIRS):
                pairs = slice(first, first + PAIRS)
                score[pairs] = (some[at[pairs]] * self.vectors[found[pairs]]).sum(axis=1)
            order = np.lexsort((ids[found], -score, at))
            rows = pd.DataFrame({"query_id": some_ids[at], "vec_id": ids[found], "score": score})
            yield rows.iloc[order].groupby("query_id").head(k)


def top_products(df: DataFrame, is_query: Column, id_col: str = "vec_id",
                 vector_col: str = "embedding", k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best other rows of every query.

    ``score`` is the inner product of the integer forms; ties go to the smaller
    id. Queries are the rows of ``df`` that fulfil ``is_query``. Vectors that are
    null or hold null or non-finite components take no part; vectors are
    compared with those of their own length. A query with fewer than ``k``
    others gets them all. Queries and vectors meet in blocks of bounded size.
    """
    rows = finite_vectors(df, id_col, vector_col, is_query.alias("is_query"))
    rows = rows.withColumn("width", F.size("vector"))
    found = rows.agg(F.sum("width"), F.sum(F.when(F.col("is_query"), F.col("width")))).first()
    blocks, query_blocks = (-(-(n or 0) // limit) or 1
                            for n, limit in zip(found, (INDEX_VALUES, QUERY_VALUES)))

    def dealt(to: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(to)).cast("int")

    def every(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1)))

    key = ["width", "block", "query_block"]
    index = rows.select("id", "vector", "width", dealt(blocks).alias("block"),
                        every(query_blocks).alias("query_block"))
    queries = rows.where("is_query").select("id", "vector", "width", every(blocks).alias("block"),
                                            dealt(query_blocks).alias("query_block"))

    def search(queries: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        if queries.empty or index.empty:
            return none
        best = ImpactIndex(integers(index["vector"])).best(
            integers(queries["vector"]), queries["id"].to_numpy(), index["id"].to_numpy(), k)
        return pd.concat([none, *best])

    best = queries.groupBy(*key).cogroup(index.groupBy(*key)).applyInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
