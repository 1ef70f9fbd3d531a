"""The jobs' columns against plain Python, and the stages from documents to a training corpus."""

import hashlib
import math
import os
import random
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece as spm
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tillscope.llm import queries

WORDS = {"en": "the ship sailed over calm water while people watched from an old harbour wall",
         "de": "das schiff fuhr langsam durch ruhiges wasser während viele leute am ufer standen"}
# Made-up insults, so that the test holds no real ones.
INSULTS = ["grobnik", "flumpwit", "snarglehead"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def crc_fold(row_id, folds):
    return zlib.crc32(str(row_id).encode()) % folds


@pytest.fixture(scope="module")
def documents():
    """(doc_id, text, lang, source, toxic): prose, insults, copies and odd rows."""
    rng = random.Random(4)
    rows = []
    for i in range(260):
        lang = "de" if i % 3 == 0 else "en"
        words = [rng.choice(WORDS[lang].split()) + rng.choice(["", "", ".", ","])
                 for _ in range(rng.randint(25, 60))]
        toxic = int(i % 5 == 1)
        for _ in range(6 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((i * 7, " ".join(words), lang, "web" if i % 4 else "books", toxic))
    rows += [(5000 + i, rows[2][1], "en", "web", 0) for i in range(4)]  # copies of one text
    rows += [(6000, None, "en", "web", 0), (6001, "", None, None, 0), (6002, " \n\t ", "de", None, 0),
             (6003, "12 + 30 = 42", None, "web", 0), (6004, "é́ ﬁne 🙂 　 x", "en", "web", 0)]
    return rows + [rows[3], rows[3]]


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    """The documents as tables, with columns named like some that the stages use themselves."""
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([r[:4] for r in documents],
                                 "doc_id long, text string, lang string, source string")
    own = ["_found", "rate", "sampled", "_topic", "topic", "n_words", "doc", "toxic", "label", "_id",
           "fp", "id", "node"]
    docs.withColumns({c: F.lit(f"own {c}") for c in own}).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(r[0], 1 - r[4], r[4]) for r in documents],
                          "doc_id long, quality int, toxic int").write.parquet(
                              f"{path}/labels.parquet")
    return path


def test_token_file_columns(spark, folder, documents):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want, start = Counter(), 0
    for doc_id, text, *_ in sorted(documents, key=lambda r: r[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        want[doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))] += 1
        start += len(ids)
    assert Counter(map(tuple, queries.token_file_index(spark, folder).collect())) == want


def test_edited_fingerprint_columns(spark, folder, documents):
    rows = sorted(((r[0], r[1] or "") for r in documents), reverse=True)
    want = Counter()
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        want[doc_id, len(text), sha(text[:len(text) - half] + following[:half])] += 1
    got = queries.edited_fingerprints(spark, folder).collect()
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in got) == want
    texts = dict(rows)
    by_print = {}
    for r in got:
        by_print.setdefault(r.fingerprint, set()).add(texts[r.doc_id])
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert [same for same in by_print.values() if len(same) > 1] == [{"", " \n\t "}]
    assert sum(map(len, by_print.values())) == len(set(texts.values()))


def test_piece_columns(spark, folder, documents):
    library = spm.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = Counter()
    for doc_id, text, *_ in documents:
        ids = library.encode(text or "")
        want[doc_id, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))] += 1
    got = queries.encoded_documents(spark, folder).collect()
    assert Counter(tuple(r)[:4] for r in got) == want


def test_held_out_languages_and_toxicity(spark, folder, documents):
    truth = {r[0]: r for r in documents}
    rows = queries.languages(spark, folder).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r[0] for r in documents)
    for r in rows:
        _, text, lang, *_ = truth[r.doc_id]
        assert r.held_out == (crc_fold(r.doc_id, 4) == 2) and 0 <= r.score <= 1
        if not any(c.isalpha() for c in text or ""):
            assert (r.lang_pred, r.score) == ("und", 0)
        elif r.doc_id < 6000:
            assert r.lang_pred == lang

    rows = queries.toxicity(spark, folder).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r[0] for r in documents)
    for r in rows:
        assert r.held_out == (crc_fold(r.doc_id, 3) == 1)
        assert r.predicted == (r.score >= 0.7) == truth[r.doc_id][4]


def test_match_and_code_columns(spark, tmp_path):
    draw = np.random.default_rng(8)
    vectors = {i * 5: draw.normal(size=32).astype("float32").tolist() for i in range(150)}
    vectors[1000] = vectors[50]
    odd = {1001: None, 1050: [math.nan] * 32, 1100: [None] + [1.0] * 31}
    rows = [(i, v, None if i % 4 == 0 else i % 3) for i, v in (vectors | odd).items()]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(
        f"{tmp_path}/embeddings.parquet")
    whole = {i: np.floor(256 * np.array(v, dtype=np.float64)).astype(int) for i, v in vectors.items()}

    want = []
    for query in (i for i in whole if i % 50 == 0):
        ranked = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(ranked[:5], 1)]
    got = queries.best_matches(spark, str(tmp_path)).select("query_id", "rank", "vec_id", "score")
    assert sorted(map(tuple, got.collect())) == sorted(want)

    parts = np.stack([whole[i] for i in sorted(whole)]).reshape(len(whole), 16, 2)
    books = parts[:64].transpose(1, 0, 2).copy()

    def nearest():
        return ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)
    for _ in range(2):
        chosen = nearest().argmin(axis=2)
        for p in range(16):
            for entry in set(chosen[:, p]):
                books[p, entry] = parts[chosen[:, p] == entry, p].sum(axis=0) // (
                    chosen[:, p] == entry).sum()
    chosen, errors = nearest().argmin(axis=2), nearest().min(axis=2).sum(axis=1)
    labels = {i: label for i, _, label in rows}
    per_label = Counter()
    for i, error in zip(sorted(whole), errors):
        per_label[labels[i]] += int(error)
    digest = sha(",".join(map(str, books.ravel().tolist())))
    want = [(i, "".join(f"{c:02x}" for c in code), int(error), per_label[labels[i]], digest)
            for i, code, error in zip(sorted(whole), chosen, errors)]
    got = queries.compressed_embeddings(spark, str(tmp_path)).select(
        "vec_id", "code", "error", "label_error", "codebooks_sha256")
    assert sorted(map(tuple, got.collect())) == want


def test_stages_keep_what_they_should(spark, folder, documents):
    docs = queries.table(spark, folder, "documents")
    truth = {r[0]: r for r in documents}
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.schema.simpleString() == docs.schema.simpleString()
        after = after.checkpoint()
        assert after.exceptAll(docs).isEmpty()
        docs, kept[name] = after, Counter(r.doc_id for r in after.collect())
    assert kept["toxicity"] == Counter(r[0] for r in documents if not r[4])
    assert kept["language"] == Counter(r[0] for r in documents if not r[4] and any(
        c.isalpha() for c in r[1] or "") and r[0] != 6004) + Counter(
            {6004: kept["language"][6004]})
    assert max(kept["near copies"].values()) == 1
    assert not any(5000 <= i < 5004 for i in kept["near copies"])
    assert {truth[i][1] for i in kept["near copies"]} == {truth[i][1] for i in kept["language"]}
    assert 0.3 * len(kept["near copies"]) < len(kept["mixing"]) < 0.7 * len(kept["near copies"])


def test_run_encodes_the_sample(spark, folder, tmp_path):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert 40 < len(rows) < 150 and all(r.n_tokens > 20 for r in rows if r.doc_id < 6000)
    for name in ("documents", "labels"):
        queries.table(spark, folder, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
