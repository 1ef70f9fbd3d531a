"""Token-id files compressed by Re-Pair grammars.

Documents are encoded in ascending id order and their ids stored in shards.
Within a shard the most frequent pairs of neighbouring symbols are replaced by
new symbols again and again. The shard stores the rules, the number of ids each
symbol expands to and what is left of the sequence, so that any stretch of ids
can be decoded without the rest.

The files are Parquet, one row per shard: Spark's writer commits them as a
whole, and readers use any store that Spark reads.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillscope.session import saved

# Ids per shard; a longer document has a shard of its own.
SHARD_IDS = 1 << 20
# A pair is replaced while it occurs at least this often in its shard.
LEAST_PAIRS = 4
# Words remembered per worker; half of them are the most recently used.
_REMEMBERED = 250_000
# Texts are encoded together up to this many characters.
_LOT_CHARS = 1 << 20
# A closing mark: one that ends a word of ASCII letters or digits.
_MARK = r"([a-zA-Z0-9])([.,;:!?])( |$)"
# Marks that may end a word in a row; an apostrophe can belong to its letters.
_MARKS = punctuation.replace("'", "")
_SHARD = ("part int, shard int, n_ids long, doc_ids binary, doc_sizes binary, first_rule int, "
          "rules binary, sizes binary, sequence binary")


def repair(ids: np.ndarray, least: int = LEAST_PAIRS) -> tuple[int, np.ndarray, np.ndarray]:
    """(number of the first rule, rules, sequence) of a Re-Pair grammar for ``ids``.

    Rule ``i`` is the pair that symbol ``first + i`` stands for. Each round
    replaces all pairs that are at least an eighth as frequent as the most frequent
    one; where occurrences overlap, every second one is replaced. A pair never
    becomes more frequent, so places where a rare one begins are passed over until a
    new symbol comes to stand there.
    """
    first = int(ids.max()) + 1 if len(ids) else 0
    sequence, rules = ids.astype(np.int64), np.empty((0, 2), dtype=np.int64)
    frequent = np.ones(len(sequence), dtype=bool)
    while len(places := np.flatnonzero(frequent[:-1])) >= least:
        # Only pairs in a bucket as frequent as a pair has to be are counted exactly.
        pairs = sequence[places] << 32 | sequence[places + 1]
        bits = min(20, len(places).bit_length())
        buckets = (pairs * np.int64(-7046029254386353131)) >> (64 - bits) & (1 << bits) - 1
        sizes = np.bincount(buckets, minlength=1 << bits)[buckets]
        frequent[places] = sizes >= least
        for limit in (max(least, sizes.max() // 8), least):
            able = np.flatnonzero(sizes >= limit)
            known, index, counts = np.unique(pairs[able], return_inverse=True, return_counts=True)
            if counts.max(initial=0) >= least:
                break
        else:
            break
        chosen = counts >= max(least, counts.max() // 8)
        taken = chosen[index]
        number = (np.cumsum(chosen) - 1)[index[taken]]
        at = places[able[taken]]
        # In a run of overlapping occurrences keep the first, third and so on.
        starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        offset = np.arange(len(at)) - np.repeat(starts, np.diff(starts, append=len(at)))
        free = offset % 2 == 0
        at, number = at[free], number[free]
        sequence[at] = first + len(rules) + number
        frequent[at] = frequent[np.maximum(at, 1) - 1] = True
        kept = np.ones(len(sequence), dtype=bool)
        kept[at + 1] = False
        sequence, frequent = sequence[kept], frequent[kept]
        new = known[chosen]
        rules = np.concatenate([rules, np.stack([new >> 32, new & 0xFFFFFFFF], axis=1)])
    return first, rules, sequence


def expansion_sizes(first: int, rules: np.ndarray) -> np.ndarray:
    """Ids that each rule's symbol stands for."""
    sizes: list[int] = []
    for left, right in rules.tolist():
        sizes.append((1 if left < first else sizes[left - first])
                     + (1 if right < first else sizes[right - first]))
    return np.array(sizes, dtype=np.int64)


def expand(first: int, rules: np.ndarray, sequence: np.ndarray,
           sizes: np.ndarray | None = None) -> np.ndarray:
    """The ids that ``sequence`` stands for.

    Each symbol in use is expanded once and copied to wherever it stands. ``sizes``
    are those of :func:`expansion_sizes`, where they are known.
    """
    sizes = expansion_sizes(first, rules) if sizes is None else sizes
    nested = np.flatnonzero(sequence >= first)
    symbols = sequence[nested] - first
    used = np.zeros(len(rules), dtype=bool)
    used[symbols] = True
    expanded = _unfold(first, rules, np.flatnonzero(used) + first)
    begins = np.cumsum(sizes * used) - sizes
    lengths = np.ones(len(sequence), dtype=np.int64)
    lengths[nested] = sizes[symbols]
    # Where each symbol's ids begin in the expanded ones, or in the sequence behind them.
    source = np.arange(len(sequence)) + len(expanded)
    source[nested] = begins[symbols]
    shift = source - (np.cumsum(lengths) - lengths)
    return np.concatenate([expanded, sequence])[np.repeat(shift, lengths) + np.arange(lengths.sum())]


def _unfold(first: int, rules: np.ndarray, sequence: np.ndarray) -> np.ndarray:
    """``sequence`` with its symbols replaced by their pairs until only ids are left."""
    while len(sequence) and (nested := sequence >= first).any():
        wide = np.repeat(sequence, nested + 1)
        left = np.flatnonzero(nested) + np.arange(nested.sum())
        wide[left], wide[left + 1] = rules[sequence[nested] - first].T
        sequence = wide
    return sequence


def decode_range(shard: dict, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a shard row, expanding only the symbols they are in."""
    first, sequence = shard["first_rule"], _longs(shard["sequence"])
    rules = _longs(shard["rules"]).reshape(-1, 2)
    sizes = np.ones(len(sequence), dtype=np.int64)
    nested = sequence >= first
    sizes[nested] = _longs(shard["sizes"])[sequence[nested] - first]
    ends = np.cumsum(sizes)
    low = int(np.searchsorted(ends, start, side="right"))
    high = int(np.searchsorted(ends, stop, side="left")) + 1
    before = int(ends[low - 1]) if low else 0
    return _unfold(first, rules, sequence[low:high])[start - before:stop - before]


def _longs(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype="<u4").astype(np.int64)


def _packed(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values, dtype="<u4").tobytes()


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves, all others for the letters from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordEncoder(dict):
    """Encodes texts like a tokenizers file that cuts at white space.

    Such a tokenizer gives every word the same ids wherever it stands, so the
    distinct words of many texts are looked up here, once each, and only unknown
    ones are encoded. Where it also ignores case and cuts before a closing mark,
    "Word," is looked up as "word" and ",". Where it keeps lower-case letters
    together, words of these go straight to its model. Where it cuts before a row of
    marks, "word..." is looked up as "word" and "...". Added tokens are matched as
    spelled, so texts that hold one in any case are only cut at white space.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.added = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.older: dict[str, bytes] = {}
        self.letters = _byte_letters()
        if self._ids("Ab, c1's\n d") != b"".join(map(self._ids, ["Ab,", "c1's", "", "d"])):
            raise ValueError(f"{tokenizer_file} does not encode words independently")
        self.folds = all(self._ids(f"AÉ{last}{mark}") == self._ids(f"aé{last.lower()}") + self._ids(mark)
                         for mark in ".,;:!?" for last in "Bc1")
        self.keeps_letters = all(self._ids(word) == self._letter_ids(word)
                                 for word in ("a", "qzxv", "wording", "été", "straße", "слово", "字"))
        self.cuts_marks = all(self._ids(word + marks) == self._ids(word) + self._ids(marks)
                              for word in ("word", "Été", "字", "a1")
                              for mark in _MARKS for marks in (mark, mark * 3, f".{mark}", f"{mark},"))

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letter_ids(self, word: str) -> bytes:
        if not word.isascii():
            word = "".join([self.letters[b] for b in word.encode()])
        return array("I", [t.id for t in self.model.tokenize(word)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._new(word)
        self[word] = ids
        return ids

    def _new(self, word: str) -> bytes:
        if word == word.lower() and is_normalized("NFC", word):
            if self.keeps_letters and word.isalpha():
                return self._letter_ids(word)
            stem = word.rstrip(_MARKS)
            if (self.cuts_marks and stem != word and stem[-1:].isalnum()
                    and not any([token in word for token in self.added])):
                return self[stem] + self[word[len(stem):]]
        return self._ids(word)

    def _words(self, texts: list[str]) -> pa.LargeListArray:
        """Words of each text whose ids, one after another, are those of the text."""
        folded, folds = [], []
        for text in texts:
            lower = text.lower()
            # The lower case of a capital sigma depends on its place.
            folds.append(self.folds and "Σ" not in text
                         and not any([token in lower for token in self.added]))
            folded.append(lower if folds[-1] else text)
        # Only these two are white space to every library.
        lines = pc.replace_substring(pa.array(folded, pa.large_string()), "\n", " ")
        marked = pc.replace_substring_regex(lines, _MARK, r"\1 \2\3")
        return pc.split_pattern(pc.if_else(pa.array(folds, pa.bool_()), marked, lines), " ")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as unsigned 32-bit integers."""
        if len(self) > _REMEMBERED // 2:
            self.older = dict(self)
            self.clear()
        words = self._words(texts)
        numbered = words.flatten().dictionary_encode()
        known = map(self.__getitem__, numbered.dictionary.to_numpy(zero_copy_only=False))
        ids = pa.array(known, pa.large_binary()).take(numbered.indices)
        # Taken values lie one after another, so a text's ids are one stretch of them.
        _, offsets, data = ids.buffers()
        ends = np.frombuffer(offsets, dtype=np.int64)[words.offsets.to_numpy()].tolist()
        packed = memoryview(data or b"")
        return [bytes(packed[a:b]) for a, b in pairwise(ends)]


def _lots(texts: list[str]) -> Iterator[slice]:
    """Stretches of ``texts`` of about _LOT_CHARS characters; a longer text is one of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > _LOT_CHARS:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    yield slice(start, len(texts))


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def _shard_row(part: int, shard: int, docs: list[tuple[int, np.ndarray]]) -> dict:
    ids = np.concatenate([i for _, i in docs])
    first, rules, sequence = repair(ids)
    return {"part": part, "shard": shard, "n_ids": len(ids),
            "doc_ids": np.array([d for d, _ in docs], dtype="<i8").tobytes(),
            "doc_sizes": _packed(np.array([len(i) for _, i in docs])),
            "first_rule": first, "rules": _packed(rules),
            "sizes": _packed(expansion_sizes(first, rules)), "sequence": _packed(sequence)}


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text",
                      partitions: int | None = None) -> None:
    """Encode ``docs`` and write their ids to ``path`` in ascending id order.

    Every document ends with ``end_id``; a null text is empty. Rows without an
    id are left out, as they have no place in the order; rows that repeat an id
    are stored one after another, ordered by text.
    """
    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = _encoder(tokenizer_file), TaskContext.get().partitionId()
        open_docs: list[tuple[int, np.ndarray]] = []
        size = shard = 0
        end = array("I", [end_id]).tobytes()
        for batch in batches:
            texts = ["" if t is None else t for t in batch["text"]]
            for lot in _lots(texts):
                for doc, packed in zip(batch["id"][lot], encoder.encode(texts[lot]), strict=True):
                    ids = np.frombuffer(packed + end, dtype=np.uint32)
                    if size and size + len(ids) > SHARD_IDS:
                        yield pd.DataFrame([_shard_row(part, shard, open_docs)])
                        open_docs, size, shard = [], 0, shard + 1
                    open_docs.append((doc, ids))
                    size += len(ids)
        if open_docs:
            yield pd.DataFrame([_shard_row(part, shard, open_docs)])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
                       ).where("id is not null")
    count = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(count, "id").sortWithinPartitions("id", "text")
    ordered.mapInPandas(shards, _SHARD).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """(id, start, ids) of every document in the files below ``path``.

    ``start`` counts the ids of all documents before it and ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(_SHARD).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (files.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select(F.col("part").alias("_part"),
                     F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before")))
    inside = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", "shard", F.coalesce(F.sum("n_ids").over(inside), F.lit(0))
                          .alias("_inside"))
    starts = (starts.join(parts, starts["part"] == parts["_part"])
              .select(F.col("part").alias("_part"), F.col("shard").alias("_shard"),
                      (F.col("_before") + F.col("_inside")).alias("first")))
    starts = saved(starts, "shard-starts")  # of known size, so the shards are not shuffled

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                ids = expand(row["first_rule"], _longs(row["rules"]).reshape(-1, 2),
                             _longs(row["sequence"]), _longs(row["sizes"])).astype("<u4")
                ends = np.cumsum(_longs(row["doc_sizes"]))
                begins = np.concatenate(([0], ends[:-1]))
                yield pd.DataFrame({
                    "id": np.frombuffer(row["doc_ids"], dtype="<i8"), "start": row["first"] + begins,
                    "ids": [ids[a:b].tobytes() for a, b in zip(begins, ends, strict=True)]})

    placed = files.join(starts, (files["part"] == starts["_part"])
                        & (files["shard"] == starts["_shard"]))
    return (placed.drop("_part", "_shard")
            .mapInPandas(documents, "id long, start long, ids binary")
            .withColumnRenamed("id", id_col))
