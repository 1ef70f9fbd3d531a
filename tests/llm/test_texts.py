"""Main text, URL rules, fingerprints, pieces and token files."""

import os
import random
import time

import numpy as np
import pytest
import sentencepiece as spm
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillscope.llm import fingerprints as fp
from tillscope.llm import token_files
from tillscope.llm.html import extract_main_text, main_text
from tillscope.llm.pieces import PieceEncoder, encode_pieces
from tillscope.llm.urls import judge_urls

PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
WORDS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
ODD_TEXTS = [None, "", " ", "a ", " a", "a  b", "▁", "a▁b ▁ c", "日本 語\n", "\x00a", "🤣 <s>",
             "It's 12 o'clock", "word " * 500]
LONG = "A sentence of the article that is long enough to count as text, with commas. "


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("just & text", "just & text"),
    ('<body><nav><a href="/">Home</a></nav><div class="ad">Buy</div><article><h1>T &amp; U</h1>'
     "<p>One<br>two <b>th</b>ree<p>Four</article><footer>x</footer>", "T & U One two three Four"),
    (f'<body><div><a href=1>One</a> <a href=2>Two</a></div><div id=c><h2>Head</h2><p>{LONG}</p>'
     f'<p>{LONG}</p></div><div class="comments"><p>{LONG}</p></div><script>"<p>x</p>"</script>',
     " ".join(["Head", LONG.strip(), LONG.strip()])),
    ("<article><p>a</p><form><p>b</p></form><aside>c</aside><p>d &lt;e&gt;</p></article>",
     "a d <e>"),
    (f'<div class="content has-sidebar"><article><p>{LONG}</p></article></div>', LONG.strip()),
    (f'<div id="page" class="sidebar"><article><p>{LONG}</p></article></div>'
     '<div class="related"><article>Teaser</article></div>', LONG.strip()),
    (f'<form><div><p>{LONG}</p><p>{LONG}</p></div></form><div class="ad">Buy</div>',
     " ".join([LONG.strip()] * 2)),
    (f'<article><p>{LONG}</p></article><div class="comments"><p>{LONG * 5}</p></div>', LONG.strip()),
    (f'<article><h2 id="navigation">Menu</h2><p>{LONG}If <math><mi>x</mi><mo>=</mo><mn>2</mn>'
     f'</math> <b class="notice">so</b></p></article>', f"Menu {LONG}If x=2 so"),
    ('<article><p title="x>One</p><p>two</p></article>', "One two"),
])
def test_main_text(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("page", [
    "<div>" * 90_000 + LONG, '<p title="x>some words</p>' * 35_000, "<a " * 300_000 + '">"',
    "<b>" * 60_000 + "<div>x</div>" * 60_000, "<nav>" * 80_000 + "<p>x" * 80_000])
def test_main_text_of_broken_megabytes_takes_seconds(page):
    start = time.perf_counter()
    main_text(page)
    assert time.perf_counter() - start < 30


def test_main_text_column(spark):
    pages = spark.createDataFrame([(None,), ("<p>a</p>",)], "html string")
    assert [r[0] for r in pages.select(extract_main_text(F.col("html"))).collect()] == ["", "a"]


def plain_verdict(url, rules):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
    host, rest = rest[:end].lower(), rest[end:]
    path = rest[:min([rest.index(c) for c in "?#" if c in rest], default=len(rest))]
    fits = [(len(h + p), v, h + p) for h, p, v in rules
            if ("." + host).endswith("." + h) and path.startswith(p)]
    best = max(fits, default=(0, "allow", None))
    return host, path, best[2], best[1]


def test_url_verdicts_match_every_rule_tried(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"),
             ("www.example.com", "/en/", "allow"), ("net", "/e", "block"), ("a.net", "/en/x", "allow")]
    urls = [f"{s}://{h}{p}" for s in ("http", "HTTPS") for h in
            ("example.com", "WWW.example.com", "b.a.net", "net", "xcom", "", "a..com", "x.org:80")
            for p in ("", "/", "/en", "/en/", "/en/x?y=/en/", "?/en/", "#z", "/en//x", "/a/en/")]
    urls += [None, "", "no scheme", "http://a.com/b://c.net/en/"] + urls[:3]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    rows = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got.collect()}
    assert rows == {i: plain_verdict(u, rules) for i, u in enumerate(urls)}


def test_fingerprints_add_up_and_tell_likeness(spark):
    rng = random.Random(9)

    def line():
        return "".join(rng.choices("abcdef ", k=30)) + "."

    a, b = [line() for _ in range(60)], [line() for _ in range(60)]
    mixed = a[:30] + b[:30]
    df = spark.createDataFrame([("\n".join(a), "\n".join(reversed(a)), "\n".join(b),
                                 "\n".join(a + b), "\n".join(mixed))], "a string, r string, "
                               "b string, ab string, m string")
    prints = df.select(*[fp.fingerprint(F.col(c)).alias(c) for c in df.columns])

    def like(x, y):
        return fp.likeness(F.col(x), F.col(y), fp.moments(F.col(x)), fp.moments(F.col(y)))

    row = prints.select(
        F.expr("a = r"), fp.add_fingerprints(F.col("a"), F.col("b")) == F.col("ab"),
        fp.subtract_fingerprints(F.col("ab"), F.col("b")) == F.col("a"),
        like("a", "r"), like("a", "m"), like("a", "b")).first()
    assert row[:3] == (True, True, True)
    assert row[3] == 1 and abs(row[4] - 0.5) < 0.2 and row[5] < 0.3


def test_next_row_over_ranges_with_gaps_ties_and_nulls(spark):
    rows = [(i * i, f"t{i}") for i in range(50)] + [(9, "again"), (None, "none")]
    df = spark.createDataFrame(rows, "id long, text string")
    got = {(r["id"], r["text"]): r["next_text"] for r in
           fp.with_next(df, "id", {"text": F.col("text")}, 7).collect()}
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    assert got == {r: order[(i + 1) % len(order)][1] for i, r in enumerate(order)}
    one = fp.with_next(df.where("id = 4"), "id", {"text": F.col("text")}, 7).collect()
    assert [r["next_text"] for r in one] == ["t2"]
    assert fp.with_next(df.where("id < 0"), "id", {"text": F.col("text")}, 7).count() == 0


@pytest.mark.skipif(not os.path.exists(PIECES), reason="needs TOKENIZER_DIR")
def test_pieces_are_the_library_s_and_cover_the_source(spark):
    library = spm.SentencePieceProcessor(model_file=PIECES)
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "id int, text string")
    for row in docs.select("text", encode_pieces(F.col("text"), PIECES).alias("p")).collect():
        text, (ids, ends, decoded) = row["text"] or "", row["p"]
        assert ids == library.encode(text)
        assert decoded == library.decode(ids)
        assert ends == sorted(ends) and (ends or [0])[-1] == len(text.encode())
    whole = PieceEncoder(PIECES)
    whole.by_word = False
    fast = PieceEncoder(PIECES)
    for text in filter(None, ODD_TEXTS):
        ids = whole.encode(text)
        assert whole.ends(text, ids).tolist() == fast.ends(text, ids).tolist()


def test_repair_round_trip_and_random_access():
    rng = np.random.default_rng(4)
    words = [rng.integers(0, 50, size=rng.integers(1, 9)) for _ in range(30)]
    ids = np.concatenate([words[i] for i in rng.integers(0, 30, size=9000)] + [[7] * 1000])
    first, rules, sequence = token_files.repair(ids.astype(np.uint32))
    assert len(rules) > 10 and len(sequence) < len(ids) / 2
    assert (token_files.expand(first, rules, sequence) == ids).all()
    shard = token_files._shard_row(0, 0, [(1, ids.astype(np.uint32))])
    for start, stop in [(0, 1), (5, 5), (17, 4000), (len(ids) - 3, len(ids))]:
        assert (token_files.decode_range(shard, start, stop) == ids[start:stop]).all()
    assert len(token_files.repair(np.empty(0, np.uint32))[2]) == 0


def test_places_of_rare_pairs_are_counted_once(monkeypatch):
    ids = np.concatenate([np.tile(np.arange(8), 500), np.arange(8, 20_000)]).astype(np.uint32)
    counted, bincount = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda x, **k: counted.append(len(x)) or bincount(x, **k))
    first, rules, sequence = token_files.repair(ids)
    assert counted[0] == len(ids) - 1 and max(counted[1:]) < len(ids) // 2
    assert (token_files.expand(first, rules, sequence) == ids).all()
    left = np.unique(np.stack([sequence[:-1], sequence[1:]]), axis=1, return_counts=True)[1]
    assert left.max() < token_files.LEAST_PAIRS


@pytest.mark.skipif(not os.path.exists(WORDS), reason="needs TOKENIZER_DIR")
def test_token_files_return_the_library_s_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_IDS", 50)
    rows = [(len(ODD_TEXTS) * 7 - i * 7, t) for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame([*rows, (None, "no id")], "doc_id long, text string")
    token_files.write_token_files(docs, str(tmp_path / "ids"), WORDS, 1, partitions=3)
    got = token_files.read_token_files(spark, str(tmp_path / "ids")).collect()
    library, start, expected = Tokenizer.from_file(WORDS), 0, []
    for doc_id, text in sorted(rows):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert sorted(tuple(r[:2]) + (bytes(r[2]),) for r in got) == expected


def test_a_fingerprint_cuts_the_text_once(spark):
    assert str(fp.fingerprint(F.col("text"))).count("split(coalesce(text") == 1


def test_a_fingerprint_counts_each_passage_of_odd_texts(spark):
    df = spark.createDataFrame([(None, []), ("", []), (" ", [" "]), ("a. a.\n\nb", ["a.", "a.", "b"])],
                               "text string, passages array<string>")
    hashed = [F.expr(f"transform(passages, p -> xxhash64(p, {i}))") for i in range(fp.HASHES)]
    for found, *hashes in df.select(fp.fingerprint(F.col("text")), *hashed).collect():
        counters = [sum((h % 2**64 >> s) & fp._MASK for h in of) for of in hashes for s in range(16)]
        assert [x % 2**64 for x in found] == [*counters, len(hashes[0])]


def test_hexadecimal_fingerprints_are_equal_for_equal_texts(spark):
    df = spark.createDataFrame([(None,), ("",), ("a.\nb.",), ("a.\nb.",)], "t string")
    rows = [r[0] for r in df.select(fp.fingerprint_hex(fp.fingerprint(F.col("t")))).collect()]
    assert rows[0] == rows[1] != rows[2] == rows[3]
    assert len({len(r) for r in rows}) == 1


def test_words_looked_up_in_parts_encode_like_the_whole_text():
    encoder = token_files.WordEncoder(WORDS)
    texts = ["It's A.B, c'S, don'T; x,, ..., \"Hi!\" (Ab.) A: ? 1,2. 'S, :)", "É, café, İ, ΑΣ, ẋ!", "",
             "<|ENDOFTEXT|> a<|EndOfText|>, <|StartOfText|>. <|endoftext|> X<|startoftext|>Y,"]
    want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in encoder.encode(texts)] == want


def test_words_before_rows_of_marks_are_looked_up_without_them():
    encoder = token_files.WordEncoder(WORDS)
    # Made up for the test: letters that change when normalised, and marks in a row.
    texts = ["plumage$$$ plumage.%% Plumage!!! don't... a'.. _b_ __ 12## ²$$", "İ,, İ$$ \u0958$$ e\u0301** ΑΣ..",
             "b<|endoftext|>.. <|endoftext|>$$ <|EndOfText|>.."]
    want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in encoder.encode(texts)] == want
    assert {"plumage", "$$$", ".%%"} <= encoder.keys()


def test_unpunctuated_texts_stay_like_their_edits(spark):
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(400)]
    cjk = "".join(chr(draw.randrange(0x4E00, 0x9000)) + "。" * (i % 9 == 0) for i in range(900))
    rows = [(" ".join(words[:200]), " ".join(words[:100] + words[300:])), (cjk, cjk[:450] + "x" * 450)]
    for row in spark.createDataFrame(rows, "a string, b string").select(
            *[fp.fingerprint(F.col(c)).alias(c) for c in "ab"]).select(
            fp.likeness(F.col("a"), F.col("b"), fp.moments(F.col("a")), fp.moments(F.col("b")))
            .alias("near")).collect():
        assert 0.2 < row.near < 0.8
