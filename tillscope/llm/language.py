"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts. The probability of the next byte is
taken from the longest context the language has seen; a byte that never
followed it is coded with the context's escape probability and then from the
context one byte shorter. The statistics are frozen after training, so the
exact code length of a text is a sum of table entries, and the language that
codes a text in the fewest bits wins.

Some language always wins, also for a text in none of them. Most parts of such
a text need far more bits per byte than the winner's own texts do, which a
model that knows their usual range recognises.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Longest context in bytes.
ORDER = 3
# Byte strings rarer than this share of a language's text are left out, which
# bounds a tree to 1 / MIN_SHARE of them whatever the size of the corpus.
MIN_SHARE = 2e-6
UNKNOWN = "und"
# Texts are compared with their language's usual bits per byte in parts of this
# many bytes, so that a quotation or a long number does not decide alone.
PART = 64
# Numbers, keys and addresses, which belong to no language.
_CODE = re.compile(rb"[!-~]*[0-9][!-~]*")
_CHUNK = 1 << 19
_SPACE = 32
_GAP = bytes([_SPACE] * ORDER)

# ASCII other than letters counts as white space: punctuation, digits and
# markup say nothing about the language.
_BYTES = np.array([b if b >= 128 or chr(b).isalpha() else _SPACE for b in range(256)],
                  dtype=np.uint8)


def _plain(text: Column) -> Column:
    return F.lower(text).cast("binary")


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences of every (ORDER + 1)-byte string per language of each batch."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            data = _BYTES[np.frombuffer(_GAP + _GAP.join(texts), dtype=np.uint8)]
            for first in range(0, len(data) - ORDER, _CHUNK):
                part = data[first:first + _CHUNK + ORDER].astype(np.int64)
                grams = part[:-ORDER]
                for i in range(1, ORDER + 1):
                    grams = grams << 8 | part[i:len(part) - ORDER + i]
                values, counts = np.unique(grams, return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": values, "n": counts})


@dataclass(frozen=True)
class LanguageModel:
    """Code lengths in bits: ``bits[row of the context, symbol, language]``.

    ``symbols`` maps a byte to its symbol and ``rows`` the packed symbols of a
    context to the row of the longest context known. ``usual[language]`` holds the
    median bits per byte of parts of new texts, and how far above it the 95th
    percentile lies.
    """

    languages: list[str]
    symbols: np.ndarray
    rows: np.ndarray
    bits: np.ndarray
    usual: np.ndarray | None = None

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each language needs for each lower-cased UTF-8 text."""
        total = np.zeros((len(texts), len(self.languages)))
        width = self.bits.shape[1]
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        starts = np.cumsum(lengths + ORDER) - lengths
        data = self.symbols[np.frombuffer(_GAP + _GAP.join(texts), dtype=np.uint8)]
        owner_ends = starts + lengths
        for first in range(ORDER, len(data), _CHUNK):
            last = min(first + _CHUNK, len(data))
            context = data[first - ORDER:last - ORDER].astype(np.int64)
            for i in range(1, ORDER):
                context = context * width + data[first - ORDER + i:last - ORDER + i]
            bits = self.bits[self.rows[context], data[first:last]]
            lo = np.searchsorted(owner_ends, first, side="right")
            hi = np.searchsorted(starts, last, side="left")
            docs = np.arange(lo, hi)[lengths[lo:hi] > 0]
            if len(docs) == 0:
                continue
            cuts = np.stack([np.maximum(starts[docs], first), np.minimum(owner_ends[docs], last)],
                            axis=1).ravel() - first
            padded = np.concatenate([bits, np.zeros((1, bits.shape[1]), bits.dtype)])
            total[docs] += np.add.reduceat(padded, cuts, axis=0, dtype=np.float64)[::2]
        return total

    def _excess(self, bits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        best = bits.argmin(axis=1)
        middle, spread = self.usual[best].T
        return (bits.min(axis=1) / np.maximum(lengths, 1) - middle) / spread

    def explained(self, texts: list[bytes], bits: np.ndarray) -> np.ndarray:
        """Whether each text, given its code lengths, is in languages of the model.

        Its parts may be in different ones. The fewer parts there are, the
        farther they may lie from what is usual.
        """
        known = np.ones(len(texts), dtype=bool)
        if self.usual is None:
            return known
        lengths = np.array([len(t) for t in texts])
        limits = 1.5 + 1.5 / np.sqrt(np.maximum(lengths / PART, 0.25))
        for i in np.flatnonzero(self._excess(bits, lengths) > limits):
            text = _CODE.sub(b"", texts[i]).strip() or texts[i]
            parts = [text[at:at + PART] for at in range(0, max(len(text) - PART // 2, 1), PART)]
            excess = self._excess(self.code_lengths(parts), np.array([len(p) for p in parts]))
            known[i] = np.median(excess) <= limits[i]
        return known


def _build_model(grams: pd.DataFrame) -> LanguageModel:
    languages = sorted(grams["lang"].unique())
    codes = grams["gram"].to_numpy()
    parts = np.stack([codes >> (8 * i) & 255 for i in range(ORDER, -1, -1)], axis=1)
    used = np.union1d(np.unique(parts), [_SPACE])
    width = len(used) + 1
    symbols = np.full(256, width - 1, dtype=np.uint8 if width <= 256 else np.uint16)
    symbols[used] = np.arange(len(used))
    symbols = symbols[_BYTES]
    parts = symbols[parts].astype(np.int64)
    which = np.searchsorted(languages, grams["lang"].to_numpy())
    counts = grams["n"].to_numpy().astype(np.float64)

    # Order by order, starting from equal probabilities of all bytes.
    rows = np.zeros(1, dtype=np.int32)
    bits = np.full((1, width, len(languages)), np.log2(256.0))
    for order in range(ORDER + 1):
        context = np.zeros(len(parts), dtype=np.int64)
        for i in range(ORDER - order, ORDER):
            context = context * width + parts[:, i]
        known, index = np.unique(context, return_inverse=True)
        seen = np.zeros((len(known), width, len(languages)))
        np.add.at(seen, (index, parts[:, ORDER], which), counts)
        total = seen.sum(axis=1, keepdims=True)
        distinct = (seen > 0).sum(axis=1, keepdims=True)
        # The same context without its first byte holds what an escape falls back to.
        shorter = bits[rows[known % width ** max(order - 1, 0)]]
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, np.log2((total + distinct) / np.maximum(distinct, 1)), 0)
            own = np.where(seen > 0, np.log2((total + distinct) / seen), escape + shorter)
        longer_rows = np.tile(rows, width) if order else rows.copy()
        base = len(bits)
        longer_rows[known] = base + np.arange(len(known))
        bits = np.concatenate([bits, own])
        rows = longer_rows
    return LanguageModel(list(languages), symbols, rows, bits.astype(np.float32))


def train_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         min_share: float = MIN_SHARE) -> LanguageModel | None:
    """Context trees of every language in ``lang_col``, from all rows of ``docs``.

    Rows without a language or a letter are ignored; None when nothing is
    left. At most 1 / ``min_share`` byte strings per language reach the driver.
    """
    text, lang = F.col(text_col), F.col(lang_col)
    rows = (docs.where(lang.isNotNull() & _has_letter(text))
            .select(lang.cast("string").alias("lang"), _plain(text).alias("text")))
    counts = (rows.mapInPandas(_count_batches, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg((F.sum("n") * F.lit(min_share)).alias("least"))
    grams = counts.join(F.broadcast(totals), "lang").where("n >= least").drop("least").toPandas()
    return _build_model(grams) if len(grams) else None


def learn_usual_lengths(model: LanguageModel | None, docs: DataFrame, text_col: str = "text",
                        lang_col: str = "lang") -> LanguageModel | None:
    """``model`` with the usual bits per byte of its languages, from the labelled rows of ``docs``.

    The middle of every text of one half is measured by context trees of the
    other half, as a text that was learned needs fewer bits than a new one. A
    language without texts in either half explains everything.
    """
    half = F.pmod(F.xxhash64(text_col), F.lit(2))
    other = train_language_model(docs.where(half == 0), text_col, lang_col)
    if model is None or other is None:
        return model

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = other.code_lengths(list(batch["part"]))
            own = np.searchsorted(other.languages, batch["lang"])
            yield pd.DataFrame({"lang": batch["lang"], "rate": bits[np.arange(len(own)), own] / PART})

    text, lang = _plain(F.col(text_col)), F.col(lang_col).cast("string")
    start = F.floor((F.octet_length(text) - PART) / 2).cast("int") + 1
    parts = (docs.where((half == 1) & lang.isin(other.languages) & _has_letter(F.col(text_col)))
             .where(F.octet_length(text) >= PART)
             .select(lang.alias("lang"), F.substring(text, start, F.lit(PART)).alias("part")))
    rates = parts.mapInPandas(measure, "lang string, rate double").groupBy("lang").agg(
        F.percentile_approx("rate", [0.5, 0.95]).alias("q"))
    usual = np.tile([0.0, np.inf], (len(model.languages), 1))
    for row in rates.where(F.col("q")[1] > F.col("q")[0]).collect():
        middle, high = row["q"]
        usual[model.languages.index(row["lang"])] = middle, high - middle
    return replace(model, usual=usual)


def identify_language(text: Column, model: LanguageModel | None) -> Column:
    """struct(lang, score) of a text column.

    ``score`` is the probability of the language given the text when all
    languages are equally likely beforehand. Null texts and texts without a
    letter are ``und`` with score 0, as are texts that no language of the model
    explains and everything without a model.
    """
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return nothing

    @F.pandas_udf("lang string, score double")
    def best(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array(model.languages, dtype=object)
        for texts in batches:
            texts = [t or b"" for t in texts]
            bits = model.code_lengths(texts)
            shortest = bits.min(axis=1, keepdims=True)
            share = np.exp2(shortest - bits).sum(axis=1)
            known = model.explained(texts, bits)
            yield pd.DataFrame({"lang": np.where(known, names[bits.argmin(axis=1)], UNKNOWN),
                                "score": np.where(known, 1.0 / share, 0.0)})

    return F.when(_has_letter(text), best(_plain(text))).otherwise(nothing)
