"""Near duplicates: a Jaccard join on word shingles that splits light and heavy work by cost.

A document is the set of its distinct runs of ``width`` words.  Two documents
link when ``100 * |A and B| >= percent * |A or B|``.

* Small sets enumerate subsets: a linked pair shares a subset that lacks only
  a few shingles of either, so equal subsets find it.
* Large sets go through inverted lists, of their rarest shingles only: a
  linked pair shares at least one of those.
* The boundary between both is the set size up to which enumerating subsets
  costs no more than scanning the lists.

The members of a list are connected unless parity sketches prove them too
different.  What is connected is compared exactly, in blocks of bounded size,
by scanning the inverted lists of the block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faena.llm.graph import components
from faena.llm.linking import POSTING, candidate_edges, candidate_lists, exact_links, forest, marks_of, may_hold, posting_batch, with_totals
from faena.llm.words import SPACED, hashed_runs, hashed_words, mix, slices, utf8
from faena.session import materialize

#: Counters that estimate how common a shingle is; their number is fixed.
COUNTERS = 1 << 19
#: Most bits of a sketch.
SKETCH_BITS = 1 << 16


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingles of each text; with fewer words the whole text is one."""
    words, first, _ = hashed_words(*utf8(texts), SPACED)
    runs = hashed_runs(words, width)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            found = runs[a:b - width + 1].copy()
            found.sort()
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        else:
            yield hashed_runs(words[a:b], b - a) if b > a else words[:0]


def set_id(shingles: np.ndarray) -> int:
    """One 64-bit name for equal sets."""
    total = mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(total.view(np.int64))


def named_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    for shingles in shingle_sets(texts, width):
        yield set_id(shingles), shingles


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """One parity bit for each group of shingles; as many bits as shingles, as a power of two."""
    bits = min(SKETCH_BITS, max(64, 1 << int(len(shingles) - 1).bit_length()))
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little")


def may_link(sizes: np.ndarray, sketches: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Edges between sets unless their sizes or sketches rule a link out.

    Groups of shingles in which only one of two sets has an odd number count
    from below how many shingles only one of them has.
    """
    order = np.argsort(sizes, kind="stable")
    grown = 100 * sizes[order[:-1]] < percent * sizes[order[1:]]
    edges = []
    for part in np.split(order, np.flatnonzero(grown) + 1):
        if len(part) < 2:
            continue
        width = min(len(sketches[k]) for k in part)
        folded = np.stack([np.bitwise_xor.reduce(np.frombuffer(sketches[k], np.uint8).reshape(-1, width), axis=0) for k in part])
        n = sizes[part]

        def close(k: int, rest: np.ndarray) -> np.ndarray:
            # |A xor B| <= (100 - percent) / (100 + percent) * (|A| + |B|) for linked sets
            apart = np.bitwise_count(folded[rest] ^ folded[k]).sum(axis=1, dtype=np.int64)
            return ((100 * np.minimum(n[rest], n[k]) >= percent * np.maximum(n[rest], n[k]))
                    & (apart * (100 + percent) <= (100 - percent) * (n[rest] + n[k])))

        edges += [(int(part[a]), int(part[b])) for a, b in forest(len(part), close)]
    return edges


def list_length(size: int, percent: int) -> int:
    """How many of a set's rarest shingles go into lists, so that linked sets share one."""
    return size - -(-size * percent // 100) + 1


def subset_count(size: int, percent: int) -> int:
    """How many subsets a small set enumerates."""
    return sum(comb(size, k) for k in range(size - -(-size * percent // 100) + 1))


def boundary(counts: np.ndarray, percent: int) -> int:
    """Largest set size at which subsets cost no more than the lists would.

    A list costs its expected length, which is estimated from the counters.
    """
    total = counts.sum(dtype=np.float64)
    expected = max(1.0, float((counts.astype(np.float64) ** 2).sum()) / total - total / len(counts)) if total else 1.0
    size = 1
    while subset_count(size + 1, percent) <= list_length(size + 1, percent) * (1 + expected):
        size += 1
    return size


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(20)).astype(np.int64) & (COUNTERS - 1)


def _count_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Documents per counter, summed over all documents."""
    def count(batches):
        counts = np.zeros(COUNTERS, dtype=np.int64)
        for batch in slices(batches, "text"):
            sets = list(shingle_sets(batch.column("text"), width))
            if sets:
                counts += np.bincount(_counter(np.concatenate(sets)), minlength=COUNTERS)
        used = np.flatnonzero(counts)
        for k in range(0, len(used), 1 << 16):
            part = used[k:k + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(counts[part])], ["counter", "n"])

    found = docs.select("text").mapInArrow(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, dtype=np.int64)
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    return counts


def _members(docs: DataFrame, width: int) -> DataFrame:
    """Every document with a hash of its text, and its set's name, size and sketch."""
    def describe(batches):
        for batch in slices(batches, "text"):
            sets = list(shingle_sets(batch.column("text"), width))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("text_hash"), pa.array([set_id(s) for s in sets], pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([parity_sketch(s).tobytes() for s in sets], pa.binary())], ["doc_id", "text_hash", "set_id", "n", "sketch"])

    return (docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
            .mapInArrow(describe, "doc_id long, text_hash long, set_id long, n long, sketch binary"))


def _postings(docs: DataFrame, width: int, percent: int, shared, small: int) -> DataFrame:
    """Keys under which a set can meet the sets it links with."""
    def post(batches):
        counts = shared.value
        for batch in slices(batches, "text"):
            keys, owners, seen = [], [], set()
            for name, s in named_sets(batch.column("text"), width):
                if not len(s) or name in seen:
                    continue
                seen.add(name)
                if len(s) <= small:
                    subsets = [set_id(np.delete(s, gone)) for k in range(list_length(len(s), percent))
                               for gone in combinations(range(len(s)), k)]
                    keys.append(mix(np.array(subsets, dtype=np.int64).view(np.uint64)))
                    owners.append(np.full(len(subsets), name))
                if len(s) * 100 > small * percent:
                    rare = np.lexsort((s, counts[_counter(s)]))[:list_length(len(s), percent)]
                    keys.append(s[rare])
                    owners.append(np.full(len(rare), name))
            if keys:
                yield posting_batch(np.concatenate(keys), np.concatenate(owners))

    return docs.select("text").mapInArrow(post, POSTING)


def _with_first(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Every document with ``first``, the document that its component starts with.

    That is the one of smallest doc_id, then of smallest text_hash; a null
    doc_id comes last.  Without shingles, ``first`` is null.
    """
    spark = docs.sparkSession
    counts = _count_shingles(docs, width)
    small = boundary(counts, percent)
    members = materialize(_members(docs, width))
    sets = members.where("n > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("sketch").alias("sketch"),
        F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")).alias("first"))
    shared = spark.sparkContext.broadcast(np.minimum(counts, np.iinfo(np.int32).max).astype(np.int32))
    lists = candidate_lists(_postings(docs, width, percent, shared, small))
    edges = candidate_edges(lists, sets.select("set_id", "n", "sketch"), lambda rows: may_link(
        rows.column("n").to_numpy(), rows.column("sketch").to_pylist(), percent))
    return first_of_component(docs, members, sets, edges, width, percent)


def first_of_component(docs: DataFrame, members: DataFrame, sets: DataFrame, edges: DataFrame, width: int, percent: int) -> DataFrame:
    """``members`` with the first document of their component, given edges that connect all sets that may link."""
    groups = components(edges)
    groups = groups.union(groups.select("root", "root").distinct()).toDF("set_id", "root")
    groups = materialize(groups.join(sets.select("set_id", "doc_id", "n"), "set_id"))
    roots = components(exact_links(docs, groups, lambda texts: named_sets(texts, width), percent))
    named = (sets.select("set_id", "first").join(roots.toDF("set_id", "root"), "set_id", "left")
             .withColumn("root", F.coalesce("root", "set_id")).withColumnRenamed("first", "own"))
    named = with_totals(named, "root", "set_id", {"first": (F.min, F.col("own"))}).select("set_id", "first")
    return (members.select("doc_id", "text_hash", "set_id", F.col("n").alias("n_shingles"))
            .join(named, "set_id", "left"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Component of every document: the smallest doc_id it reaches by links.

    Returns doc_id, n_shingles and component_id for each row of ``docs``, which
    needs ``doc_id`` (long) and ``text``; other columns are ignored.  A null or
    blank text has no shingle, links with nothing and is its own component.
    Repeated rows and equal texts share a component.  A null doc_id takes part,
    but names a component only if no other document in it has an id.
    """
    return _with_first(docs, width, percent).select(
        "doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component: that of smallest doc_id, a null one coming last.

    Among different texts of that doc_id a hash of the text decides.  Blank
    texts, and rows that repeat both doc_id and text of one that stays, are kept.
    Only rows that may have to go are joined with those that do; the others
    stay where they are, so their texts are not shuffled.
    """
    gone = materialize(_with_first(docs, width, percent)
            .where("n_shingles > 0 and not (doc_id <=> first.doc_id and text_hash = first.text_hash)")
            .select(F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash")).distinct())
    marks = docs.sparkSession.sparkContext.broadcast(marks_of(gone.select(F.xxhash64("gone_id", "gone_hash").alias("name"))))
    marked = F.arrow_udf(lambda names: pa.array(may_hold(marks.value, names.to_numpy())), "boolean")
    may_go = marked(F.xxhash64("doc_id", F.xxhash64("text")))
    kept = docs.where(may_go).join(
        gone, F.col("doc_id").eqNullSafe(F.col("gone_id")) & (F.xxhash64("text") == F.col("gone_hash")), "left_anti")
    return docs.where(~may_go).union(kept)
