"""Near copies, embeddings and components against brute force."""

import math
import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tillscope.llm.simhash import (block_count, linked_fingerprints, near_copy_groups,
                                    text_fingerprint)
from tillscope.llm.tables import keep_one_per_group
from tillscope.llm.vectors import Forest, near_duplicate_vectors, split_margin
from tillscope.operators.components import connected_components


def grouped(nodes, linked):
    """Smallest node reachable from each node."""
    group = {}
    for start in sorted(nodes):
        pending = [start]
        while pending:
            node = pending.pop()
            if node not in group:
                group[node] = start
                pending += [n for n in nodes if n not in group and linked(node, n)]
    return group


def test_components_of_a_chain_a_star_and_self_links(spark):
    links = ([(i + 1, i) for i in range(10, 40)] + [(100, i) for i in range(101, 130)]
             + [(7, 7), (None, 3), (5, None)])
    found = dict(connected_components(
        spark.createDataFrame(links, "src long, dst long")).collect())
    expected = {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 130)} | {7: 7}
    assert found == expected


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "")
             .replace("\n", " ").replace("\t", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    votes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(v >> b & 1 for v in votes) * 2 > len(votes))


def test_fingerprint_of_one_text():
    for text in [None, "", " \n", "One", "É a É b", "a b c d e f\tg a b c d", "x " * 300]:
        raw = None if text is None else text.encode()
        assert text_fingerprint(raw) % 2**64 == plain_fingerprint(text)


def test_near_copy_groups_match_all_pairs(spark):
    rng = random.Random(1)

    def word():
        return "".join(rng.choices("abcdefgh", k=4))

    texts = [" ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(60)]
    for base in list(texts[:6]):  # near copies with a few words changed
        for _ in range(30):
            words = base.split()
            words[rng.randrange(len(words))] = word()
            texts.append(" ".join(words))
    texts += [None, "", texts[0], texts[0]]
    rows = [(i * 3, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp int")
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    expected = grouped(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    found = near_copy_groups(docs)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in found.collect()}
    assert got == {i: (f"{p:016x}", expected[i]) for i, p in prints.items()}

    kept = keep_one_per_group(docs, found, "doc_id")
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))
    assert kept.columns == docs.columns


def test_links_join_the_same_fingerprints_as_all_pairs(spark):
    rng = random.Random(5)

    def flipped(fp, bits):
        return fp ^ sum(1 << b for b in rng.sample(range(64), bits))

    centres = [rng.getrandbits(64) for _ in range(30)]
    prints = {flipped(c, rng.randrange(7)) for c in centres for _ in range(12)}
    prints |= {flipped(centres[0], rng.randrange(3)) for _ in range(300)}  # a dense group
    prints |= {0, 2**64 - 1, 15, 31, 2**63}
    prints = dict(enumerate(sorted(prints)))
    nodes = spark.createDataFrame([(i, p - 2**64 if p >= 2**63 else p) for i, p in prints.items()],
                                  "node long, fp long")
    for max_bits in (0, 2, 4, 9):
        links = linked_fingerprints(nodes, max_bits).collect()
        joined = {i: set() for i in prints}
        for src, dst in links:
            joined[src].add(dst)
            joined[dst].add(src)
        near = {i: {j for j in prints if (prints[i] ^ prints[j]).bit_count() <= max_bits}
                for i in prints}
        assert grouped(prints, lambda a, b: b in joined[a]) == grouped(prints, lambda a, b: b in near[a])


def test_more_fingerprints_are_cut_into_more_blocks():
    assert [block_count(n, 4) for n in (0, 7000, 10**6, 10**8, 10**9)] == [5, 5, 6, 7, 8]
    assert block_count(10**12, 4) == 9 and block_count(10**12, 0) > 0
    assert all(block_count(10**12, bits) > bits for bits in range(64))


def test_one_row_per_group_with_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (None, "b"), (None, "b")],
                                 "doc_id long, text string")
    kept = keep_one_per_group(docs, near_copy_groups(docs), "doc_id").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == [(0, "b"), (0, "b"), (1, "a")]


def test_near_copies_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_copy_groups(docs).count() == 0


def test_linked_embeddings_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    rows = []
    for i in range(700):
        base = centres[i % 40] if i < 500 else rng.normal(size=16)
        rows.append((i, (base + rng.normal(size=16) * 0.09).astype("float32").tolist(), i % 3))
    rows += [(1000 + i, rows[i % 2][1], rows[i % 2][2]) for i in range(6)]  # exact copies
    nan, inf = math.nan, math.inf
    odd = [None, [0.0] * 16, [nan] * 16, [inf] + [1.0] * 15, [None] + [1.0] * 15]
    rows += [(2000 + i, v, 1) for i, v in enumerate(odd)] + [(2100, rows[0][1], None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"])
           for r in near_duplicate_vectors(df, leaf_rows=40).collect()}

    usable = {i: np.array(v, float) / np.linalg.norm(v) for i, v, label in rows[:706]}
    labels = {i: label for i, _, label in rows}
    near = {(a, b) for a in usable for b in usable if a != b and labels[a] == labels[b]
            and usable[a] @ usable[b] >= 0.98}
    group = grouped(usable, lambda a, b: (a, b) in near)
    links = {a: 0 for a in usable}
    for a, _ in near:
        links[a] += 1
    assert len(near) > 500
    assert got == ({i: (links[i], group[i], group[i] == i) for i in usable}
                   | {i: (0, i, True) for i in [2000, 2001, 2002, 2003, 2004, 2100]})


def test_embeddings_of_nothing(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_duplicate_vectors(df).agg(F.count("*")).first()[0] == 0


def test_a_forest_brings_close_vectors_together_at_every_width():
    draw = np.random.default_rng(1)
    for width in (64, 384, 768):
        vectors = draw.normal(size=(8000, width))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        moved = draw.normal(size=(200, width))
        moved -= (moved * vectors[:200]).sum(axis=1, keepdims=True) * vectors[:200]
        moved /= np.linalg.norm(moved, axis=1, keepdims=True)
        vectors = np.concatenate([vectors, 0.98 * vectors[:200] + math.sqrt(1 - 0.98**2) * moved])
        forest = Forest(vectors, 4, 6, split_margin(width, 0.98, 0.5), 11)
        met = set()
        for tree in range(4):
            rows, leaves = forest.leaves(vectors, tree)
            placed = set(zip(rows, leaves))
            met |= {r for r, leaf in placed if r < 200 and (r + 8000, leaf) in placed}
            assert (np.bincount(leaves) ** 2.0).sum() < 0.1 * len(vectors) ** 2
        assert len(met) >= 190
