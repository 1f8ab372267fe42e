"""Byte-pair encoding and decoding of texts with a segment tree over pair ranks.

The leaves of the tree hold the ranks of adjacent symbol pairs and its root the
lowest, leftmost one.  Each merge updates the few pairs around it in
logarithmic time, until no pair can be merged.
"""

from __future__ import annotations

import json
import unicodedata
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from faena.llm.words import slices

#: Words whose encoding a worker remembers at a time, and the length of the longest.
REMEMBERED_WORDS = 300_000
REMEMBERED_LENGTH = 64
_NEVER = 1 << 62


class Vocabulary(NamedTuple):
    """What encoding and decoding need of a tokenizer file."""

    tokens: list[str]
    merges: dict[tuple[int, int], tuple[int, int]]  # pair of ids -> rank, id of the merged symbol
    inner: list[int]  # id of each byte within a word
    last: list[int]  # id of each byte at a word's end
    special: dict[str, int]
    pattern: str


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself, or the next free one from U+0100."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer file (JSON) that merges bytes within words and marks word ends."""
    with open(path, encoding="utf-8") as file:
        data = json.load(file)
    ids, end = data["model"]["vocab"], data["model"]["end_of_word_suffix"]
    special = {x["content"]: x["id"] for x in data["added_tokens"]}
    tokens = [""] * (1 + max(*ids.values(), *special.values()))
    for text, k in [*ids.items(), *special.items()]:
        tokens[k] = text
    merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(data["model"]["merges"])}
    pattern = data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
    symbols = byte_symbols()
    return Vocabulary(tokens, merges, [ids[s] for s in symbols], [ids[s + end] for s in symbols], special, pattern)


def merge(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge the lowest-ranked adjacent pair, the leftmost first, until none is left."""
    n = len(symbols)
    if n < 2:
        return symbols
    size = 1 << (n - 2).bit_length()
    tree = [_NEVER] * (2 * size + 1)  # the last symbol starts no pair; its leaf stays as it is
    for k in range(n - 1):
        found = merges.get((symbols[k], symbols[k + 1]))
        if found:
            tree[size + k] = found[0] * n + k
    for k in range(size - 1, 0, -1):
        one, two = tree[2 * k], tree[2 * k + 1]
        tree[k] = one if one < two else two
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))

    def update(k: int, value: int) -> None:
        at = size + k
        if tree[at] == value:
            return
        tree[at] = value
        while at > 1:
            other = tree[at ^ 1]
            if other < value:
                value = other
            at >>= 1
            if tree[at] == value:  # nothing changes further up
                return
            tree[at] = value

    def rank(k: int) -> int:
        found = merges.get((symbols[k], symbols[after[k]])) if after[k] < n else None
        return found[0] * n + k if found else _NEVER

    while tree[1] != _NEVER:
        k = tree[1] % n
        gone = after[k]
        symbols[k] = merges[symbols[k], symbols[gone]][1]
        symbols[gone] = -1
        after[k] = after[gone]
        if after[k] < n:
            before[after[k]] = k
        update(gone, _NEVER)
        update(k, rank(k))
        if before[k] >= 0:
            update(before[k], rank(before[k]))
    return [s for s in symbols if s >= 0]


def _remember(known: dict[str, tuple[int, ...]], word: str, ids: tuple[int, ...]) -> None:
    """Keep an encoding; the memory starts afresh when it is full, and long words do not enter it."""
    if len(word) <= REMEMBERED_LENGTH:
        if len(known) >= REMEMBERED_WORDS:
            known.clear()
        known[word] = ids


class Encoder:
    """Encodes whole texts; remembers the encoding of recent words and of their pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.find = regex.compile(vocabulary.pattern).findall
        self.known: dict[str, tuple[int, ...]] = {}
        self.pieces: dict[str, tuple[int, ...]] = {}
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None

    def _piece(self, piece: str) -> tuple[int, ...]:
        ids = self.pieces.get(piece)
        if ids is None:
            data = piece.encode("utf-8")
            ids = tuple(merge([self.vocabulary.inner[b] for b in data[:-1]] + [self.vocabulary.last[data[-1]]], self.vocabulary.merges))
            _remember(self.pieces, piece, ids)
        return ids

    def _word(self, word: str) -> tuple[int, ...]:
        """Ids of a run of characters without blanks, which may hold several pieces."""
        # Each character is lower-cased by itself, so a final sigma stays as it is.
        pieces = self.find(unicodedata.normalize("NFC", word).replace("Σ", "σ").lower())
        ids = self._piece(pieces[0]) if len(pieces) == 1 else tuple(k for piece in pieces for k in self._piece(piece))
        _remember(self.known, word, ids)
        return ids

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; the strings of special tokens become those tokens."""
        ids: list[int] = []
        parts = self.special.split(text) if self.special else [text]
        known = self.known
        for k, part in enumerate(parts):
            if k % 2:
                ids.append(self.vocabulary.special[part])
                continue
            for word in part.replace("\n", " ").split(" "):
                found = known.get(word)
                ids += self._word(word) if found is None else found
        return ids

    def decode(self, ids: list[int]) -> str:
        """The tokens' strings, with word ends marked as in the vocabulary, parted by blanks."""
        return " ".join(map(self.vocabulary.tokens.__getitem__, ids))


def _mapped(docs: DataFrame, vocabulary: Vocabulary, work, schema: StructType) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def apply(batches):
        encoder = Encoder(Vocabulary(*shared.value))
        for batch in slices(batches, "text"):
            yield work(encoder, batch)

    return docs.mapInArrow(apply, schema)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, *, decode: bool = True) -> DataFrame:
    """``docs`` with the token ids of its ``text`` and, unless ``decode`` is false, the text that they decode to.

    Adds ``ids`` (array of int) and ``decoded``; existing columns of these names
    are replaced.  A null or blank text has no ids and decodes to nothing.
    """
    docs = docs.drop("ids", "decoded")

    def work(encoder: Encoder, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = [encoder.encode(text or "") for text in batch.column("text").to_pylist()]
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        flat = np.fromiter(chain.from_iterable(ids), dtype=np.int32, count=int(ends[-1]))
        added = {"ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))}
        if decode:
            added["decoded"] = pa.array(map(encoder.decode, ids), pa.string())
        return pa.RecordBatch.from_arrays([*batch.columns, *added.values()], [*batch.schema.names, *added])

    added = StructType.fromDDL("ids array<int>, decoded string" if decode else "ids array<int>")
    return _mapped(docs, vocabulary, work, StructType([*docs.schema.fields, *added.fields]))
