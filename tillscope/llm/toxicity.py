"""Toxicity from a weighted lexicon.

The lexicon holds word beginnings with a weight each. Texts are folded first,
so that a word spelled with look-alike letters or digits still matches, and all
entries are found in one pass over the text by an Aho-Corasick automaton.
Matches inside an exception phrase do not count. The summed weight is divided
by a measure of the text's length and turned into a score from 0 to 1.

The lexicon, the exceptions and the scale of the score are learned from
labelled rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.session import checkpointed

# The score from which a text counts as toxic.
TOXIC_SCORE = 0.7
# Words added to every text's length, so that one match in a few words is no
# stronger evidence than one in a paragraph.
SHORT_TEXT = 100
# At most this many labelled rows are used to learn the lexicon.
TRAINING_ROWS = 20_000

# Letters that look like a Latin letter: Cyrillic, then Greek.
_LOOKALIKES = ("асеіјкморѕтух"
               "αβεικνορτυχ",
               "aceijkmopstyx" "abeiknoptux")
# Digits written for a letter. One stands for i as well as l, so both letters
# fold to i.
_DIGITS = ("0134578", "oieastb")
_FOLD = {c: " " for c in range(128) if not chr(c).isalnum()}
_FOLD |= {ord(a): b for a, b in zip(*_LOOKALIKES, strict=True)}
_FOLD |= {ord(a): b for a, b in zip(*_DIGITS, strict=True)}
_FOLD[ord("l")] = "i"
_INNER_SIGNS = re.compile(r"(?<=[^\W\d_])[@$]+(?=[^\W\d_])")

_SHORTEST, _LONGEST = 4, 12
_LEAST_ROWS = 3
# Words of a learned exception phrase, and how often clean rows have to hold it.
_PHRASE_WORDS = 3
_LEAST_PHRASES = 3


def fold_text(text: str) -> str:
    """``text`` as words of folded letters with one space around each."""
    text = text.lower()
    if "@" in text or "$" in text:
        text = _INNER_SIGNS.sub(lambda m: m[0].replace("@", "a").replace("$", "s"), text)
    return " " + " ".join(text.translate(_FOLD).split()) + " "


@dataclass(frozen=True)
class ToxicityModel:
    """``lexicon``: weight by folded word beginning; ``exceptions``: folded phrases.

    ``cut`` is the length-normalised weight that scores ``TOXIC_SCORE``.
    """

    lexicon: dict[str, float]
    exceptions: frozenset[str] = field(default_factory=frozenset)
    cut: float = 1.0

    def automaton(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for stem, weight in self.lexicon.items():
            found.add_word(f" {stem}", (len(stem), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 1, None))
        if not len(found):
            return None
        found.make_automaton()
        return found

    def density(self, text: str | None, automaton: ahocorasick.Automaton | None) -> float:
        """Summed weight of the matches per word; a text counts as SHORT_TEXT words more."""
        if not text or automaton is None:
            return 0.0
        folded = fold_text(text)
        hits, allowed = [], []
        for end, (length, weight) in automaton.iter(folded):
            if weight is None:
                allowed.append((end - length, end))
            else:
                hits.append((end - length, weight))
        total = sum(w for at, w in hits if not any(a <= at < b for a, b in allowed))
        return total / (folded.count(" ") - 1 + SHORT_TEXT) if total else 0.0

    def score(self, density: float) -> float:
        if density <= 0:
            return 0.0
        return density / (density + self.cut * (1 - TOXIC_SCORE) / TOXIC_SCORE)


def _stems(text: str) -> set[str]:
    return {w[:n] for w in set(fold_text(text).split())
            for n in range(_SHORTEST, min(len(w), _LONGEST) + 1)}


def _signature(text: str) -> int:
    """The smallest hash of the text's three-word runs: near copies mostly share it."""
    words = fold_text(text).split()
    runs = {" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))}
    return min(xxhash.xxh64_intdigest(r) for r in runs) >> 1


def _count_stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    toxic: Counter[str] = Counter()
    for batch in batches:
        for text in batch["text"]:
            toxic.update(_stems(text))
    yield pd.DataFrame({"stem": list(toxic), "n": list(toxic.values())},
                       ).astype({"stem": str, "n": "int64"})


def _choose_stems(toxic: dict[str, int], clean: dict[str, int], n_toxic: int,
                  n_clean: int) -> dict[str, float]:
    """Word beginnings that set toxic rows apart, with log-odds weights.

    A beginning is kept when its rows are too one-sided to be chance given how
    many beginnings were tried. Of the beginnings of one word the most telling
    is taken, then the longest that loses no support.
    """
    share = n_toxic / (n_toxic + n_clean)
    tried = math.log(max(len(toxic), 1)) + math.log(20)
    chosen: dict[str, float] = {}
    blocked: set[str] = set()
    extensions: dict[str, list[str]] = {}
    for stem in toxic:
        extensions.setdefault(stem[:-1], []).append(stem)

    def surprise(stem: str) -> float:
        a, b = toxic[stem], clean.get(stem, 0)
        rate = a / (a + b)
        if rate <= share:
            return 0.0
        return a * math.log(rate / share) + (b * math.log((1 - rate) / (1 - share)) if b else 0)

    telling = {s: surprise(s) for s in toxic}
    for stem in sorted((s for s in toxic if telling[s] >= tried),
                       key=lambda s: (-telling[s], len(s), s)):
        if stem in blocked:
            continue
        if any(stem[:n] in chosen for n in range(_SHORTEST, len(stem))):
            continue
        while longer := [e for e in extensions.get(stem, []) if toxic[e] >= 0.97 * toxic[stem]]:
            stem = longer[0]
        odds = (toxic[stem] + 0.5) / (n_toxic + 1) / ((clean.get(stem, 0) + 0.5) / (n_clean + 1))
        chosen[stem] = round(math.log2(odds), 3)
        blocked.update(stem[:n] for n in range(_SHORTEST, len(stem) + 1))
    return chosen


def _phrases(text: str, lexicon: dict[str, float]) -> Iterator[str]:
    """Every run of _PHRASE_WORDS words of a text that holds a match of the lexicon."""
    words = fold_text(text).split()
    known = {w for w in set(words)
             if any(w[:n] in lexicon for n in range(_SHORTEST, min(len(w), _LONGEST) + 1))}
    if known:
        for i in range(len(words) - _PHRASE_WORDS + 1):
            run = words[i:i + _PHRASE_WORDS]
            if not known.isdisjoint(run):
                yield " ".join(run)


def _learn_exceptions(rows: DataFrame, lexicon: dict[str, float]) -> frozenset[str]:
    """Phrases around matches that recur in clean rows and are in no toxic one."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter((phrase, y) for y, text in zip(batch["y"], batch["text"], strict=True)
                            for phrase in _phrases(text, lexicon))
            yield pd.DataFrame([(p, y, n) for (p, y), n in found.items()],
                               columns=["phrase", "y", "n"])

    counts = rows.select("y", "text").mapInPandas(count, "phrase string, y int, n long")
    return frozenset(r["phrase"] for r in counts.groupBy("phrase").agg(
        F.max("y").alias("toxic"), F.sum("n").alias("n"))
        .where((F.col("toxic") == 0) & (F.col("n") >= _LEAST_PHRASES)).collect())


def _choose_cut(rows: list[tuple[int, float]]) -> float:
    """The density between toxic and clean rows that errs least on ``rows``."""
    ranked = sorted((d, y) for y, d in rows)
    errors = sum(1 for _, y in ranked if y == 0)
    best, cut, before = (errors + 1, 0.0), 1.0, 0.0
    for i, (d, y) in enumerate(ranked):
        if d > before and (errors, -(d - before)) < best:
            best, cut = (errors, -(d - before)), (before + d) / 2
        errors += 1 if y else -1
        before = d
    return cut


def train_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text", label_col: str = "toxic",
                         exceptions: frozenset[str] = frozenset(),
                         max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn the lexicon and exceptions from ``labels`` (id, 0 or 1) of ``docs``.

    ``exceptions`` are phrases known to be harmless besides those learned.
    Uses at most ``max_rows`` labelled rows, chosen by a hash of the id. Near
    copies count once, or the rare words they share would look telling.
    Labels that are null and labelled texts that are null are ignored. Without
    toxic rows the lexicon is empty and every text scores 0.
    """
    sample = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("y"))
              .where("id is not null and y in (0, 1)").distinct()
              .orderBy(F.xxhash64("id", "y"), "id", "y").limit(max_rows))
    rows = checkpointed(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                        .dropna().join(F.broadcast(sample), "id")
                        .select("y", "text", _near_copy_key(F.col("text")).alias("copy"))
                        .dropDuplicates(["y", "copy"]))
    sizes = {r["y"]: r["n"] for r in rows.groupBy("y").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(1):
        return ToxicityModel({}, frozenset(exceptions))

    def counted(label: int) -> DataFrame:
        return (rows.where(F.col("y") == label).mapInPandas(_count_stems, "stem string, n long")
                .groupBy("stem").agg(F.sum("n").alias("n")))

    # Beginnings of toxic rows only: their number is bounded by the sample.
    toxic = counted(1).where(F.col("n") >= _LEAST_ROWS)
    both = toxic.join(counted(0).withColumnRenamed("n", "clean"), "stem", "left").toPandas()
    lexicon = _choose_stems(dict(zip(both["stem"], both["n"], strict=True)),
                            dict(zip(both["stem"], both["clean"].fillna(0), strict=True)),
                            sizes[1], sizes.get(0, 0))
    given = frozenset(fold_text(e).strip() for e in exceptions)
    model = ToxicityModel(lexicon, given | _learn_exceptions(rows, lexicon))
    densities = rows.select("y", _density(F.col("text"), model).alias("d")).collect()
    return ToxicityModel(lexicon, model.exceptions,
                         _choose_cut([(r["y"], r["d"]) for r in densities]))


def _near_copy_key(text: Column) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(_signature).astype("int64")
    return of(text)


def _density(text: Column, model: ToxicityModel) -> Column:
    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = model.automaton()
        for texts in batches:
            yield pd.Series([model.density(t, automaton) for t in texts], dtype="float64")
    return of(text)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of a text column; null and empty texts score 0."""
    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = model.automaton()
        for texts in batches:
            yield pd.Series([model.score(model.density(t, automaton)) for t in texts],
                            dtype="float64")
    return of(text)
