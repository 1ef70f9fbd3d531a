"""Vectors compressed to short codes by ball k-means.

A vector is cut into equal parts and each part is replaced by the index of the
nearest entry in its position's codebook. The parts that share an entry form a
ball around it. Only entries closer to that entry than the ball's diameter can
take parts from it; parts in the ball's stable core, nearer to their entry than
half way to the next, keep it unseen, and the ring a part lies in tells which
entries must be compared. All arithmetic is on integers, so results are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.integer_vectors import finite_vectors, integers
from tillscope.session import saved


@dataclass(frozen=True)
class CodedVectors:
    """``rows`` (id, label, code, error) and ``codebooks`` (part, entry, position)."""

    rows: DataFrame
    codebooks: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components in decimal, by part, entry and position."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel())).encode()).hexdigest()


def nearest_entries(parts: np.ndarray, book: np.ndarray, home: np.ndarray,
                    ) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to each part's nearest entry, ties to the lower index.

    ``home`` is the entry whose ball each part was in; any choice gives the same
    result, a near one gives it sooner.
    """
    gaps = ((book[:, None] - book[None]) ** 2).sum(axis=2)
    order = np.argsort(gaps, axis=1, kind="stable")
    gaps = np.take_along_axis(gaps, order, axis=1)

    best, least = home.copy(), ((parts - book[home]) ** 2).sum(axis=1)
    radius = np.zeros(len(book), dtype=np.int64)
    np.maximum.at(radius, home, least)
    neighbours = (gaps <= 4 * radius[:, None]).sum(axis=1)

    # Entries within twice a part's distance of its home; the home is one of them.
    rings = np.zeros(len(parts), dtype=np.int64)
    for place in range(neighbours[home].max(initial=0)):
        rings += gaps[home, place] <= 4 * least
    moving = np.flatnonzero(rings > 1)
    place = 0
    while len(moving):
        entry = order[home[moving], place]
        distance = ((parts[moving] - book[entry]) ** 2).sum(axis=1)
        nearer = (distance < least[moving]) | ((distance == least[moving]) & (entry < best[moving]))
        best[moving[nearer]], least[moving[nearer]] = entry[nearer], distance[nearer]
        place += 1
        moving = moving[rings[moving] > place]
    return best, least


def _assign(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """``rows`` with the code and error of every vector under ``books``."""
    parts = len(books)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            cut = integers(batch["vector"]).reshape(len(batch), parts, -1)
            homes = np.frombuffer(b"".join(batch["code"]), np.uint8).reshape(-1, parts)
            found = [nearest_entries(cut[:, p], books[p], homes[:, p].astype(np.int64))
                     for p in range(parts)]
            codes = np.stack([best for best, _ in found], axis=1).astype(np.uint8)
            yield batch.assign(code=[c.tobytes() for c in codes],
                               error=sum(least for _, least in found))

    return rows.mapInPandas(assign, rows.schema)


def _means(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the floor of its parts' mean; unused entries stay."""
    parts, entries, width = books.shape

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((parts * entries, width + 1), dtype=np.int64)
        for batch in batches:
            cut = integers(batch["vector"]).reshape(-1, width) if len(batch) else []
            codes = np.frombuffer(b"".join(batch["code"]), np.uint8).reshape(-1, parts)
            places = (codes + np.arange(parts) * entries).ravel()
            if len(places):
                np.add.at(totals, places, np.column_stack([cut, np.ones(len(cut), np.int64)]))
        used = np.flatnonzero(totals[:, -1])
        yield pd.DataFrame({"place": np.repeat(used, width + 1),
                            "position": np.tile(np.arange(width + 1), len(used)),
                            "total": totals[used].ravel()})

    sums = (rows.select("vector", "code").mapInPandas(add, "place int, position int, total long")
            .groupBy("place", "position").agg(F.sum("total").alias("total")).toPandas())
    totals = np.zeros((parts * entries, width + 1), dtype=np.int64)
    totals[sums["place"], sums["position"]] = sums["total"]
    used = totals[:, -1] > 0
    new = books.reshape(-1, width).copy()
    new[used] = totals[used, :-1] // totals[used, -1:]
    return new.reshape(books.shape)


def compress_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label", parts: int = 16, entries: int = 64,
                     rounds: int = 2) -> CodedVectors:
    """Codes of all usable vectors and the codebooks fitted to all of them.

    Codebooks start as the parts of the vectors with the ``entries`` (at most
    256) smallest ids. ``code`` holds one byte per part and ``error`` the squared
    distances to the entries, summed over parts. Vectors that are null or hold
    null or non-finite components are left out, as are those of another length
    than the first's. Equal vectors get equal codes; an empty table gives none.
    """
    rows = finite_vectors(df, id_col, vector_col, F.col(label_col).alias("label"))
    length = rows.agg(F.min_by(F.size("vector"), "id")).first()[0] or 0
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} parts")
    rows = rows.where(F.size("vector") == length)
    first = rows.orderBy("id", "vector").limit(entries).select("vector").toPandas()["vector"]
    # At first every part counts as lying in the first entry's ball.
    rows = rows.withColumns({"code": F.lit(bytes(parts)), "error": F.lit(0).cast("long")})
    if first.empty:
        return CodedVectors(rows.drop("vector"), np.zeros((parts, 0, 0), dtype=np.int64))
    books = integers(first).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        rows = saved(_assign(rows, books), "coded-vectors")
        books = _means(rows, books)
    return CodedVectors(_assign(rows, books).drop("vector"), books)
