"""Words of Arrow text columns as numpy arrays of 64-bit hashes.

Texts are handled as UTF-8 bytes.  All word separators are ASCII, so a byte
table decides where words begin, and a whole batch is split and hashed
without a Python step per word.  Two different words share a hash with a
chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Words are runs of anything but ASCII white space.
SPACED = np.ones(256, dtype=bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False

#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93

#: Text bytes handled at once by one Python worker.
SLICE_BYTES = 4 << 20


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the offset of each; null counts as empty."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches of at most ``limit`` text bytes, or one text if that is longer."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        first = 0
        while first < len(ends):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(first, last - first)
            first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hashed_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word with A-Z lower-cased, where each text's words begin among them, and each word's first byte."""
    data = LOWER[data]
    inside = is_word[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    starts[heads] = inside[heads]
    begin = np.flatnonzero(starts)
    if not len(begin):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64), begin
    # A word's hash is a polynomial in its bytes; powers count from the start of
    # the batch, and the inverse power of a word's start takes that back.
    values = np.cumprod(np.full(len(data), _BASE, dtype=np.uint64))
    values *= data.astype(np.uint64) + np.uint64(1)
    values *= inside
    hashes = np.add.reduceat(values, begin)
    back = np.cumprod(np.full(len(data), pow(_BASE, -1, 1 << 64), dtype=np.uint64))
    return mix(hashes * back[begin]), np.searchsorted(begin, offsets), begin


def hashed_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, by its first word."""
    count = max(0, len(words) - length + 1)
    runs = np.zeros(count, dtype=np.uint64)
    for k in range(length):
        runs = runs * np.uint64(_STEP) + words[k:k + count]
    return mix(runs + np.uint64(length))
