"""Benchmark decontamination by searching suffix arrays of the training texts.

Each batch of documents becomes one suffix array over its words.  Every suffix
of every benchmark item is binary-searched in it, each different one once, which
yields all places where a window of an item occurs word for word.  Windows that
follow each other in the document join into the longest matches.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faena.llm.words import ALPHANUMERIC, hashed_words, slices, utf8
from faena.session import materialize

#: Text bytes of benchmark items that are searched for in one pass.
BLOCK_BYTES = 8 << 20


class Windows(NamedTuple):
    """The different windows of benchmark items."""

    words: np.ndarray  # hashes, padded with 0 after a short item's end
    length: np.ndarray
    items: np.ndarray  # rows of the items that hold each window, window after window
    first: np.ndarray  # where the items of each window begin
    names: list[str]


def item_windows(names: list[str], texts: pa.Array, width: int) -> Windows:
    """All runs of ``width`` words of each item; an item of fewer words is one window."""
    words, first, _ = hashed_words(*utf8(texts), ALPHANUMERIC)
    count = np.diff(first)
    runs = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    item = np.repeat(np.arange(len(names)), runs)
    at = np.arange(len(item)) - np.repeat(np.cumsum(runs) - runs, runs)
    length = np.minimum(count, width)[item]
    padded = np.concatenate([words, np.zeros(width, dtype=np.uint64)])
    table = padded[(first[:-1][item] + at)[:, None] + np.arange(width)]
    table[np.arange(width) >= length[:, None]] = 0
    _, once, window = np.unique(table, axis=0, return_index=True, return_inverse=True)
    pairs = np.unique(np.stack([window.ravel(), item], axis=1), axis=0)
    return Windows(table[once], length[once], pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(once) + 1)), names)


def stretches(group: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of the same group joined where they touch or overlap, by group and start."""
    order = np.lexsort((start, group))
    group, start, end = group[order], start[order], end[order]
    shift = group * (end.max(initial=0) + 1)
    far = np.maximum.accumulate(end + shift) - shift
    fresh = np.ones(len(group), dtype=bool)
    fresh[1:] = (group[1:] != group[:-1]) | (start[1:] > far[:-1])
    heads = np.flatnonzero(fresh)
    return group[heads], start[heads], far[np.append(heads[1:], len(group))[:len(heads)] - 1]


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by at least their first ``depth`` words, by prefix doubling."""
    _, rank = np.unique(words, return_inverse=True)
    done = 1
    while done < depth:
        following = np.zeros(len(rank), dtype=np.int64)
        following[:-done or None] = rank[done:] + 1 if done < len(rank) else 0
        _, rank = np.unique(rank * np.int64(len(rank) + 1) + following, return_inverse=True)
        done *= 2
    return np.argsort(rank, kind="stable")


def search(words: np.ndarray, suffixes: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """First and end position in the suffix array of the suffixes that begin with each window."""
    width = windows.words.shape[1]
    padded = np.concatenate([words, np.zeros(width, dtype=np.uint64)])
    columns, inside = np.arange(width), np.arange(width) < windows.length[:, None]
    rows = np.arange(len(windows.length))
    bounds = []
    for upper in (False, True):
        low, high = np.zeros(len(rows), dtype=np.int64), np.full(len(rows), len(suffixes))
        while (open_ := low < high).any():
            middle = (low + high) // 2
            found = padded[suffixes[np.minimum(middle, len(suffixes) - 1)][:, None] + columns]
            differs = (found != windows.words) & inside
            k = differs.argmax(axis=1)
            smaller = np.where(differs[rows, k], found[rows, k] < windows.words[rows, k], upper)
            low = np.where(open_ & smaller, middle + 1, low)
            high = np.where(open_ & ~smaller, middle, high)
        bounds.append(low)
    return bounds[0], bounds[1]


def verbatim_matches(texts: pa.Array, windows: Windows) -> tuple[np.ndarray, list[list[tuple[int, int, int]]]]:
    """Word count of each text and its longest matches as (item, first word, end word)."""
    words, first, _ = hashed_words(*utf8(texts), ALPHANUMERIC)
    counts = np.diff(first)
    matches: list[list[tuple[int, int, int]]] = [[] for _ in counts]
    if not len(words) or not len(windows.length):
        return counts, matches
    # A 0 after each text keeps matches within it.
    begin = first[:-1] + np.arange(len(counts))
    joined = np.insert(words, first[1:], 0)
    low, high = search(joined, (suffixes := suffix_array(joined, windows.words.shape[1])), windows)
    times = high - low
    if not times.any():
        return counts, matches
    window = np.repeat(np.arange(len(times)), times)
    place = suffixes[np.repeat(low - np.cumsum(times) + times, times) + np.arange(len(window))]
    # Repeats of a window join before its items are listed, so a text that repeats itself gives few ranges.
    window, start, end = stretches(window, place, place + windows.length[window])
    holders = np.diff(windows.first)[window]
    item = windows.items[np.repeat(windows.first[window] - np.cumsum(holders) + holders, holders) + np.arange(holders.sum())]
    item, start, end = stretches(item, np.repeat(start, holders), np.repeat(end, holders))
    text = np.searchsorted(begin, start, side="right") - 1
    for t, i, a, b in zip(text.tolist(), item.tolist(), (start - begin[text]).tolist(), (end - begin[text]).tolist()):
        matches[t].append((i, a, b))
    return counts, matches


def covered(ranges: list[tuple[int, int]]) -> int:
    """How many words lie in any of the ranges."""
    total = reached = 0
    for a, b in sorted(ranges):
        total += max(0, b - max(a, reached))
        reached = max(reached, b)
    return total


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 13, share: int = 20) -> DataFrame:
    """``docs`` with what it repeats of the benchmark.

    ``benchmark`` has ``item_id`` and ``text``.  Adds n_words; ``matches``, the
    longest stretches of which every word lies in a window of one item (item_id
    as text, first and end word); n_hit, the words inside any of them; and
    ``contaminated``: there is a hit, and at least one word in ``share`` is hit.  Existing columns of these names are replaced.  Null or blank texts have no words and match
    nothing.  Items are searched for in blocks of bounded size, one pass each.
    """
    found = docs.drop("n_words", "n_hit", "matches", "contaminated")
    kind = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    schema = StructType([*found.schema.fields, *StructType.fromDDL(
        "n_words long, n_hit long, matches array<struct<item_id: string, start: int, end: int>>").fields])
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        shared = docs.sparkSession.sparkContext.broadcast(
            tuple(item_windows([x or "" for x in part["item_id"].to_pylist()], part["text"], width)))

        def look(batches, shared=shared, earlier=block > 0):
            windows = Windows(*shared.value)
            for batch in slices(batches, "text"):
                counts, matches = verbatim_matches(batch.column("text"), windows)
                rows = [[{"item_id": windows.names[i], "start": a, "end": b} for i, a, b in own] for own in matches]
                columns = batch.columns
                if earlier:
                    rows = [old + new for old, new in zip(columns[-1].to_pylist(), rows)]
                    columns = columns[:-3]
                hit = [covered([(m["start"], m["end"]) for m in own]) for own in rows]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(counts, pa.int64()), pa.array(hit, pa.int64()), pa.array(rows, kind)], schema.names)

        found = (materialize(found) if block else found).mapInArrow(look, schema)
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words")))
