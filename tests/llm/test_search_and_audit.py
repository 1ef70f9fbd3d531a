"""Exact search, filter audit and vector codes against plain Python."""

import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillscope.llm import filter_audit, queries, top_products
from tillscope.llm.filter_audit import audit_texts
from tillscope.llm.vector_codes import compress_vectors, nearest_entries

VECTORS = "vec_id long, embedding array<float>, label int, score string"


def write_tables(folder, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def made_vectors(count, width=32, seed=3):
    """Random vectors with copies, repeated values and unusable rows."""
    draw = np.random.default_rng(seed)
    rows = []
    for i in range(count):
        vector = draw.normal(size=width) / math.sqrt(width)
        if i % 7 == 3:
            vector = np.array(rows[i // 2][1] or [0.25] * width, dtype=float)
        rows.append((i, [float(np.float32(x)) for x in vector], [None, 0, 1][i % 3], "x"))
    odd = [None, [None] + [0.5] * (width - 1), [math.nan] * width, [math.inf] + [0.0] * (width - 1),
           [0.0] * width, [-3.0] * width]
    return rows + [(count + i, v, 1, None) for i, v in enumerate(odd)]


def plain_integers(rows):
    return {i: [math.floor(256 * x) for x in v] for i, v, *_ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}


def plain_best(rows, step, k):
    whole = plain_integers(rows)
    found = set()
    for q in whole:
        if q % step == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i)
                            for i, v in whole.items() if i != q)
            found |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])}
    return found


@pytest.mark.parametrize("values", [1 << 20, 1 << 11])
def test_best_matches(spark, tmp_path, monkeypatch, values):
    monkeypatch.setattr(top_products, "INDEX_VALUES", values)
    monkeypatch.setattr(top_products, "QUERY_VALUES", values // 8)
    rows = made_vectors(400)
    folder = write_tables(tmp_path, embeddings=spark.createDataFrame(rows, VECTORS))
    got = queries.best_matches(spark, folder)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert {tuple(r) for r in got.collect()} == plain_best(rows, 50, 5)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_best_matches_with_few_others(spark, count):
    rows = [(i, [0.5, -0.5], 0, "") for i in range(count)]
    got = top_products.top_products(spark.createDataFrame(rows, VECTORS), F.lit(True), k=5)
    assert {tuple(r) for r in got.collect()} == plain_best(rows, 1, 5)


def test_search_stops_early_only_on_proof():
    draw = np.random.default_rng(5)
    vectors = draw.integers(-200, 200, size=(3000, 16))
    asked = draw.integers(-200, 200, size=(20, 16))
    own = np.zeros((20, 3000), dtype=bool)
    at, found = top_products.ImpactIndex(vectors).possible(asked, own, 5)
    assert len(at) <= 20 * 3000 * top_products.FEW
    pairs = set(zip(at, found))
    for q, scores in enumerate(asked @ vectors.T):
        assert all((q, i) in pairs for i in np.flatnonzero(scores >= np.sort(scores)[-5]))


def plain_codes(rows, parts=16, entries=64, rounds=2):
    """Every part against every entry, in plain Python."""
    whole = plain_integers(rows)
    ids = sorted(whole)
    cut = {i: [tuple(whole[i][p * len(whole[i]) // parts:(p + 1) * len(whole[i]) // parts])
               for p in range(parts)] for i in ids}
    books = [[cut[i][p] for i in ids[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for i in ids:
                members.setdefault(nearest(cut[i][p], book)[1], []).append(cut[i][p])
            for n, found in members.items():
                book[n] = tuple(sum(x) // len(found) for x in zip(*found))
    found = {i: [nearest(cut[i][p], books[p]) for p in range(parts)] for i in ids}
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode())
    return {i: ("".join(f"{n:02x}" for _, n in f), sum(d for d, _ in f)) for i, f in found.items()
            }, digest.hexdigest()


@pytest.mark.parametrize("count", [0, 20, 500])
def test_compressed_embeddings(spark, tmp_path, count):
    rows = made_vectors(count)
    folder = write_tables(tmp_path, embeddings=spark.createDataFrame(rows, VECTORS))
    codes, digest = plain_codes(rows)
    labels = {i: label for i, _, label, _ in rows}
    errors = {}
    for i, (_, error) in codes.items():
        errors[labels[i]] = errors.get(labels[i], 0) + error
    got = queries.compressed_embeddings(spark, folder)
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, got.collect())) == [
        (i, code, error, errors[labels[i]], digest) for i, (code, error) in sorted(codes.items())]


def test_codes_of_an_empty_table(spark):
    coded = compress_vectors(spark.createDataFrame([], VECTORS))
    assert coded.rows.count() == 0 and coded.codebooks.size == 0


def test_ball_search_from_any_home():
    draw = np.random.default_rng(1)
    parts, book = draw.integers(-9, 9, size=(2000, 3)), draw.integers(-9, 9, size=(40, 3))
    distances = ((parts[:, None] - book) ** 2).sum(axis=2)
    for home in (np.zeros(2000, int), draw.integers(0, 40, 2000), distances.argmin(axis=1)):
        best, least = nearest_entries(parts, book, home)
        assert (best == distances.argmin(axis=1)).all() and (least == distances.min(axis=1)).all()


def made_documents(count):
    """Made-up texts that fail the filters in many combinations, copies included."""
    draw = random.Random(4)
    texts = [None, "", " \t\n", "A", " x ", "é" * 50 + "AB", "w " * 250 + "|"]
    for i in range(count):
        words = [f"w{draw.randrange(draw.choice([20, 5000]))}" for _ in range(draw.choice([5, 240]))]
        words += draw.choice([[], ["ABCDEF"] * 8, ["#"], ["$", "XYZ" * 20]])
        texts.append(draw.choice([" ".join(words), texts[draw.randrange(len(texts))]]))
    return [(i, t, draw.choice(["web", "web", "web", "", None, "books"]))
            for i, t in enumerate(texts)]


def plain_audit(docs, labels):
    fails, parts, first = {}, {}, {}
    for i, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = {f for f, failed in zip("ABCDE", [
            len(words) < 200, 100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 2 * len(text), re.search(r"[#$%&*|]", text),
            first.setdefault(text, i) != i]) if failed}
        parts.setdefault(source or "", []).append(i)
    rows = {}
    for part, ids in parts.items():
        shapley = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            kept = set(ids)
            for step, f in enumerate(order, 1):
                gone = {i for i in kept if f in fails[i]}
                redundant = sum(f in fails[i] for i in ids) - len(gone)
                kept -= gone
                shapley[f] += len(gone)
                rows[part, "".join(order), step] = [
                    len(kept), len(gone), redundant, sum(fails[i] == {f} for i in ids),
                    sum(labels.get(i, (0, 0))[0] for i in gone),
                    sum(labels.get(i, (0, 0))[1] for i in gone)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return sorted((*key, *row) for key, row in rows.items())


@pytest.mark.parametrize("range_rows", [1 << 18, 50])
def test_audited_filters(spark, tmp_path, monkeypatch, range_rows):
    monkeypatch.setattr(filter_audit, "RANGE_ROWS", range_rows)
    docs = made_documents(300)
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 200, 3)}
    folder = write_tables(
        tmp_path, documents=spark.createDataFrame(docs, "doc_id long, text string, source string"),
        labels=spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(1, None, None)],
                                     "doc_id long, quality int, toxic int"))
    got = queries.audited_filters(spark, folder)
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant",
                           "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert sorted(map(tuple, got.collect())) == plain_audit(docs, labels)


def test_audit_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "x", "a"), (1, "x", "a"), (1, "x", "a")],
                                 "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = audit_texts(docs, labels).where("filter_order = 'EDCBA'").orderBy("step").collect()
    assert [(r.removed, r.kept) for r in got] == [(0, 1), (0, 1), (0, 1), (0, 1), (1, 0)]
    assert audit_texts(docs.limit(0), labels).count() == 0
