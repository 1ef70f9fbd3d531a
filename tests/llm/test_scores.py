"""Toxicity, language and mixing on made-up rows."""

import random

from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from tillscope.llm.language import identify_language, train_language_model
from tillscope.llm.mixing import sample_mix
from tillscope.llm.toxicity import ToxicityModel, fold_text, toxicity_score, train_toxicity_model

# Made-up languages of few syllables, and a made-up insult.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["schr", "ung", "fel", "zig"],
             "cc": ["kao", "éla", "mié", "tué"]}
INSULT = "grobnik"


def prose(rng, lang, words=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
                    for _ in range(words))


def test_language_of_held_out_texts(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, lang), lang) for i in range(200) for lang in SYLLABLES]
    rows += [(900, None, "aa"), (901, "123 !", "aa"), (902, prose(rng, "bb"), None)]
    docs = spark.createDataFrame(rows, "id int, text string, lang string")
    model = train_language_model(docs.where("id % 2 = 0"))
    found = docs.select("id", "lang", identify_language(F.col("text"), model).alias("p")).collect()
    assert all(r["p"]["lang"] == r["lang"] for r in found if r["id"] < 900 and r["id"] % 2)
    assert all(0 <= r["p"]["score"] <= 1 for r in found)
    odd = {r["id"]: r["p"]["lang"] for r in found if r["id"] >= 900}
    assert odd == {900: "und", 901: "und", 902: "bb"}


def test_code_lengths_do_not_depend_on_neighbouring_texts(spark):
    rng = random.Random(6)
    docs = spark.createDataFrame([(prose(rng, x), x) for x in SYLLABLES for _ in range(20)],
                                 "text string, lang string")
    model = train_language_model(docs)
    texts = [prose(rng, x, n).encode() for x in SYLLABLES for n in (1, 30, 200)] + [b"", b"x"]
    together = model.code_lengths(texts)
    for text, bits in zip(texts, together, strict=True):
        assert abs(model.code_lengths([text])[0] - bits).max() < 1e-3


def test_language_without_training_rows(spark):
    docs = spark.createDataFrame([(None, None)], "text string, lang string")
    assert train_language_model(docs) is None
    assert docs.select(identify_language(F.lit("word"), None).alias("p")).first()["p"][0] == "und"


def test_texts_in_no_known_language_are_dropped(spark):
    rng = random.Random(11)
    docs = [(i, prose(rng, lang), lang) for i in range(200) for lang in ("aa", "bb")]
    key = "k3y" + "".join(rng.choices("0123456789abcdef", k=60))  # a made-up credential
    docs += [(900, prose(rng, "aa", 3), None), (901, prose(rng, "aa") + prose(rng, "bb"), None),
             (902, f"{prose(rng, 'bb', 5)} {key}", None)]
    docs += [(950, prose(rng, "cc", 300), None), (951, prose(rng, "cc", 10), None),
             (952, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=2000)), None)]
    rows = spark.createDataFrame(docs, "doc_id int, text string, lang string")
    kept = [r["doc_id"] for r in keep_known_languages(spark, rows, "").collect()]
    assert sorted(kept) == sorted(i for i, _, _ in docs if i < 950)


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(7)
    rows, labels = [], []
    for i in range(400):
        words, toxic = prose(rng, "aa", rng.randint(20, 300)).split(), int(i % 5 == 0)
        for _ in range((2 + len(words) // 60) * toxic):
            words.insert(rng.randrange(len(words)), rng.choice([INSULT, INSULT + "ka", "Grobn1k"]))
        rows.append((i, " ".join(words)))
        labels.append((i, toxic))
    rows += [(500, None), (501, "")]
    labels += [(500, 1), (501, None), (None, 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    marks = spark.createDataFrame(labels, "doc_id int, toxic int")
    model = train_toxicity_model(docs, marks.where("doc_id < 250 or doc_id >= 500"))
    scored = dict(docs.select("doc_id", toxicity_score(F.col("text"), model)).collect())
    assert all((scored[i] >= 0.7) == (i % 5 == 0) for i in range(400))
    assert scored[500] == scored[501] == 0


def test_harmless_phrases_are_learned_from_clean_rows(spark):
    rng = random.Random(12)
    phrase = f"kami {INSULT} tulo"  # made up, as are the rows
    rows = [(i, f"{prose(rng, 'aa')} {INSULT if i % 4 == 0 else ''} {prose(rng, 'aa')}", int(i % 4 == 0))
            for i in range(200)]
    rows += [(i, f"{prose(rng, 'aa')} {phrase} {prose(rng, 'aa')}", 0) for i in range(200, 205)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = train_toxicity_model(docs, docs.select("doc_id", "toxic"))
    new = spark.createDataFrame([(f"{phrase} {prose(rng, 'aa')} {phrase}",),
                                 (f"{INSULT} {prose(rng, 'aa')} {INSULT}",)], "text string")
    harmless, toxic = (r[0] for r in new.select(toxicity_score(F.col("text"), model)).collect())
    assert harmless == 0 and toxic >= 0.7


def test_folding_and_exception_phrases():
    assert fold_text("Gr0bn1k! Lіst") == " grobnik iist "  # the first i of the list is Cyrillic
    model = ToxicityModel({"grobnik": 8.0}, frozenset(["no grobnik here"]), 0.02)
    found = model.automaton()
    assert model.density("a grobniks", found) > 0
    assert model.density("there is no grobnik here", found) == 0
    assert model.density("agrobnik", found) == 0


def test_toxicity_without_toxic_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    marks = spark.createDataFrame([], "doc_id int, toxic int")
    assert train_toxicity_model(docs, marks).lexicon == {}


def test_mix_reaches_its_targets(spark):
    rng = random.Random(8)
    rows = [(i, rng.choices(["x", "y", None], [8, 3, 1])[0], rng.choices(["en", "de"], [3, 1])[0],
             rng.randint(1, 200)) for i in range(20_000)]
    rows.append((-1, "x", "en", 0))
    docs = spark.createDataFrame(rows, "id int, source string, lang string, n long")
    targets = {"source": {"x": 0.5, "y": 0.3, None: 0.2}, "lang": {"en": 0.6, "de": 0.4}}
    mixed = sample_mix(docs, ["source", "lang"], "n", "id", targets=targets, share=0.2)
    assert mixed.count() == len(rows)
    assert mixed.columns == [*docs.columns, "rate", "sampled"]
    for dim, wanted in targets.items():
        got = {r[0]: r[1] for r in mixed.groupBy(dim).agg(F.sum(F.col("n") * F.col("rate")))
               .collect()}
        total = sum(got.values())
        assert all(abs(got[v] / total - share) < 0.005 for v, share in wanted.items())
    drawn, total = mixed.agg(F.sum(F.when(F.col("sampled"), F.col("n"))), F.sum("n")).first()
    assert abs(drawn / total - 0.2) < 0.02


def test_mix_of_nothing(spark):
    docs = spark.createDataFrame([], "id int, source string, n long")
    assert sample_mix(docs, ["source"], "n", "id").count() == 0
