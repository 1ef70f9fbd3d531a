"""SentencePiece encoding with the source span of every piece.

A model normalises text before it cuts it: the longest prefix found in its
character map is replaced, again and again, and white space is escaped. The
normaliser here records which source byte every normalised byte comes from, so
each piece can be projected back to the bytes of the original text.

Pieces of the supported models never reach over a space into the next word, so
the words of a text are encoded independently and repeated words are looked up.
Models without that property encode whole texts.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece as spm
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

_ESCAPED_SPACE = "▁"
_ESCAPE = _ESCAPED_SPACE.encode()
# Words remembered per worker; half of them are the most recently used.
_REMEMBERED = 500_000
# Texts encoded before their pieces are handed on.
_TEXTS = 500
_RUN = re.compile(r" +[^ ]*")
ENCODED = "ids array<int>, ends array<int>, decoded string"


def read_character_map(blob: bytes) -> dict[bytes, bytes]:
    """Replacement by source prefix of a compiled character map.

    The map is a double-array trie, preceded by its size in bytes and followed
    by the replacements, each ended by a zero byte. Every unit of the trie
    holds a label, an offset to its children and whether it has a value.
    """
    if not blob:
        return {}
    size = int.from_bytes(blob[:4], "little")
    units = np.frombuffer(blob[4:4 + size], dtype="<u4").astype(np.int64)
    texts = blob[4 + size:]
    found: dict[bytes, bytes] = {}

    def children(unit: int) -> int:
        return unit >> 10 << ((unit & 512) >> 6)

    pending = [(children(int(units[0])), b"")]
    while pending:
        base, prefix = pending.pop()
        for label in range(1, 256):
            at = base ^ label
            if at >= len(units) or int(units[at]) & 0x800000FF != label:
                continue
            unit, key = int(units[at]), prefix + bytes([label])
            below = at ^ children(unit)
            if unit & 256:
                start = int(units[below]) & 0x7FFFFFFF
                found[key] = texts[start:texts.index(b"\0", start)]
            pending.append((below, key))
    return found


class PieceEncoder:
    """Encodes and decodes like the sentencepiece library, and adds source spans."""

    def __init__(self, model_file: str):
        self.processor = spm.SentencePieceProcessor(model_file=model_file)
        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(self.processor.serialized_model_proto())
        spec = model.normalizer_spec
        self.character_map = read_character_map(spec.precompiled_charsmap)
        self.longest = max(map(len, self.character_map), default=0)
        self.adds_space = spec.add_dummy_prefix
        self.trims = spec.remove_extra_whitespaces
        # Bytes of normalised text per piece, an escaped space counting as one.
        self.sizes = np.array([
            1 if p.type == p.BYTE else len(p.piece.replace(_ESCAPED_SPACE, " ").encode())
            for p in model.pieces], dtype=np.int32)
        self.unknown = self.processor.unk_id()
        crossing = any(_ESCAPED_SPACE in p.piece.lstrip(_ESCAPED_SPACE) for p in model.pieces)
        self.by_word = (not crossing and not self.character_map and not self.trims
                        and self.adds_space and model.trainer_spec.byte_fallback
                        and not any(p.type == p.USER_DEFINED for p in model.pieces))
        # An empty text has no leading space, so a lone space is looked up after a letter.
        letter = self.processor.encode("x")
        self.space = array("i", self.processor.encode("x ")[len(letter):]).tobytes()
        self.words: dict[str, bytes] = {"": self.space}
        self.older: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        """The ids the library gives for ``text``."""
        if not self.by_word or not text:
            return np.array(self.processor.encode(text), dtype=np.int32)
        # Every word comes with the spaces before it, less one.
        words = ([run[1:] for run in _RUN.findall(" " + text)]
                 if "  " in text or text[0] == " " else text.split(" "))
        return np.frombuffer(b"".join([self.words.get(w) or self._new(w) for w in words]),
                             dtype=np.int32)

    def _new(self, word: str) -> bytes:
        ids = self.older.get(word) or array("i", self.processor.encode(word)).tobytes()
        if len(self.words) >= _REMEMBERED // 2:
            self.words, self.older = {"": self.space}, self.words
        if len(word) <= 64:
            self.words[word] = ids
        return ids

    def normalise(self, text: str) -> tuple[bytes, np.ndarray]:
        """Normalised bytes, spaces not escaped, and the source offset of each and of the end."""
        source = text.encode()
        out, origin, at = bytearray(), [], 0
        while at < len(source):
            for size in range(min(self.longest, len(source) - at), 0, -1):
                if source[at:at + size] in self.character_map:
                    new = self.character_map[source[at:at + size]]
                    break
            else:
                size = max(1, (source[at] >= 0xC0) + (source[at] >= 0xE0) + (source[at] >= 0xF0) + 1)
                new = source[at:at + size]
            if new == _ESCAPE:  # stands for a space already
                new = b" "
            out += new
            origin += [at] * len(new)
            at += size
        if self.trims:
            kept = [i for i, b in enumerate(out)
                    if b != 32 or i > 0 and out[i - 1] != 32]
            while kept and out[kept[-1]] == 32:
                kept.pop()
            out, origin = bytearray(out[i] for i in kept), [origin[i] for i in kept]
        if self.adds_space and out:
            out[:0], origin[:0] = b" ", [origin[0]]
        return bytes(out), np.array([*origin, len(source)], dtype=np.int32)

    def ends(self, text: str, ids: np.ndarray) -> np.ndarray:
        """The byte of ``text`` where each piece ends, which is where the next one starts."""
        if self.by_word and _ESCAPED_SPACE not in text:
            return np.cumsum(self.sizes[ids], dtype=np.int32) - 1
        normal, origin = self.normalise(text)
        sizes = [int(self.sizes[piece]) if piece != self.unknown
                 else len(surface.replace(_ESCAPED_SPACE, " ").encode())
                 for piece, surface in zip(ids.tolist(), self.processor.encode(text, out_type=str),
                                           strict=True)]
        return origin[np.minimum(np.cumsum(sizes, dtype=np.int64), len(normal))]

    def decode(self, ids: np.ndarray) -> str:
        return self.processor.decode(ids.tolist())


@lru_cache(maxsize=2)
def _encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def _encoded(encoder: PieceEncoder, texts: list[str]) -> pd.DataFrame:
    ids = [encoder.encode(t) for t in texts]
    return pd.DataFrame({"ids": ids,
                         "ends": [encoder.ends(t, i) for t, i in zip(texts, ids, strict=True)],
                         "decoded": [encoder.decode(i) for i in ids]})


def encode_pieces(text: Column, model_file: str) -> Column:
    """struct(ids, ends, decoded) of a text column.

    ``ids`` are the library's, without begin or end ids. ``ends`` holds the byte
    of the UTF-8 text where each piece ends; the first starts at 0 and every
    other where the one before it ends. ``decoded`` is the text the ids decode
    to. Null counts as empty. ``model_file`` must be readable on the executors.
    """
    @F.pandas_udf(ENCODED)
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(model_file)
        for texts in batches:
            texts = ["" if t is None else t for t in texts]
            for first in range(0, len(texts), _TEXTS):
                yield _encoded(encoder, texts[first:first + _TEXTS])
    return of(text)
