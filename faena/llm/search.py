"""Ranked lexical search by best positions in impact lists.

Documents are ranked for each item by how often they hold the item's terms,
damped by their length; rare terms weigh more.  Every batch of documents has
one list per term, sorted by what the term adds to a document's score.  A
search reads the lists from the top.  Each document it meets is looked up in
the item's other lists at once, which marks its position there as seen.  A
list's best position is the end of its unbroken run of seen positions: no
document still unseen can score more than the entries there add up to.  The
search stops when that sum is strictly below the k-th best score.
"""

from __future__ import annotations

from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from faena.llm.words import ALPHANUMERIC, hashed_words, slices, utf8

#: Text bytes of items that are searched for in one pass.
BLOCK_BYTES = 4 << 20
#: Parts into which the candidates of one item are dealt before the last comparison.
PARTS = 64
#: Names under which the number of documents and of all their terms are counted.
DOCUMENTS, WORDS = -1, -2


class Items(NamedTuple):
    """Terms of the items of one pass."""

    vocabulary: np.ndarray  # sorted hashes of all terms
    terms: list[np.ndarray]  # distinct terms of each item, as numbers in the vocabulary
    repeats: list[np.ndarray]


class Lists(NamedTuple):
    """Impact lists of a batch, one after the other."""

    begin: np.ndarray  # first entry of each term; the last value ends the last list
    impact: np.ndarray  # from high to low within a list
    doc: np.ndarray
    key: np.ndarray  # term and document of every entry as one number, sorted
    entry: np.ndarray  # where the entry of a key stands
    docs: int


def item_terms(texts: pa.Array) -> Items:
    words, first, _ = hashed_words(*utf8(texts), ALPHANUMERIC)
    vocabulary, number = np.unique(words, return_inverse=True)
    counted = [np.unique(number[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:])]
    return Items(vocabulary, [terms for terms, _ in counted], [n for _, n in counted])


def occurrences(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text, and for the vocabulary's: term and text as one number, sorted, and how often they meet."""
    words, first, _ = hashed_words(*utf8(texts), ALPHANUMERIC)
    lengths = np.diff(first)
    if not len(vocabulary):
        return lengths, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    term = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    known = vocabulary[term] == words
    text = np.repeat(np.arange(len(lengths)), lengths)
    key, times = np.unique(term[known] * len(lengths) + text[known], return_counts=True)
    return lengths, key, times


def impact_lists(texts: pa.Array, vocabulary: np.ndarray, documents: int, words: int) -> Lists:
    """Lists of the vocabulary over a batch; ``documents`` and ``words`` count the whole corpus."""
    lengths, key, times = occurrences(texts, vocabulary)
    term, doc = key // max(1, len(lengths)), key % max(1, len(lengths))
    damping = 100 - 75 + (75 * lengths * documents) // max(1, words)
    impact = (1_000_000_000 * times) // (1000 * times + 8 * damping[doc])
    order = np.lexsort((-impact, term))
    entry = np.empty(len(order), dtype=np.int64)
    entry[order] = np.arange(len(order))
    return Lists(np.searchsorted(term, np.arange(len(vocabulary) + 1)), impact[order], doc[order], key, entry, len(lengths))


def best_documents(lists: Lists, terms: np.ndarray, weights: np.ndarray, k: int, rank: np.ndarray, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents of highest score, and their scores.

    Equal scores are ordered by ``rank``.  Scores below ``least`` are of no
    interest, and those of 0 never count.
    """
    length = lists.begin[terms + 1] - lists.begin[terms]
    terms, weights, length = terms[length > 0], weights[length > 0], length[length > 0]
    found, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    if not len(terms):
        return found, scores
    begin = lists.begin[terms]
    offset = np.cumsum(length) - length
    seen = np.zeros(length.sum() + 1, dtype=bool)
    position = np.arange(len(seen))
    met = np.zeros(lists.docs, dtype=bool)
    best, step = np.zeros(len(terms), dtype=np.int64), k
    while True:
        reads = np.minimum(step, length - best)
        entries = np.repeat(begin + best - np.cumsum(reads) + reads, reads) + np.arange(reads.sum())
        new = np.zeros(lists.docs, dtype=bool)
        new[lists.doc[entries]] = True
        new = np.flatnonzero(new & ~met)
        met[new] = True
        # Look the new documents up in all lists of the item.
        key = terms[:, None] * lists.docs + new
        at = np.minimum(np.searchsorted(lists.key, key), len(lists.key) - 1)
        row, column = np.nonzero(lists.key[at] == key)
        entry = lists.entry[at[row, column]]
        score = np.zeros(len(new), dtype=np.int64)
        np.add.at(score, column, weights[row] * lists.impact[entry])
        seen[offset[row] + entry - begin[row]] = True
        # A list's best position ends its unbroken run of seen ones.
        gap = np.minimum.reduceat(np.where(seen, len(seen), position), offset)
        best = np.minimum(gap - offset, length)
        bound = (weights * np.where(best < length, lists.impact[begin + best - 1], 0)).sum()
        found, scores = np.append(found, new[score > 0]), np.append(scores, score[score > 0])
        top = np.lexsort((rank[found], -scores))[:k]
        found, scores = found[top], scores[top]
        if (best == length).all() or bound < (max(least, scores[-1]) if len(scores) == k else least):
            return found, scores
        step *= 2


def _best_rows(rows: DataFrame, k: int, *keys: Column | str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search(docs: DataFrame, part: pa.Table, kind: StructType, k: int) -> DataFrame:
    """Candidates of the items of one pass: the best documents of each task."""
    context = docs.sparkSession.sparkContext
    items = item_terms(part["text"])
    vocabulary = context.broadcast(items.vocabulary)

    def count(batches):
        df, documents, words = np.zeros(len(vocabulary.value), dtype=np.int64), 0, 0
        for batch in slices(batches, "text"):
            lengths, key, _ = occurrences(batch.column("text"), vocabulary.value)
            df += np.bincount(key // max(1, len(lengths)), minlength=len(df))
            documents += int((lengths > 0).sum())
            words += int(lengths.sum())
        used = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array([DOCUMENTS, WORDS, *used.tolist()], pa.int64()),
                                          pa.array([documents, words, *df[used].tolist()], pa.int64())], ["term", "n"])

    counts = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = dict(zip(counts["term"].to_pylist(), counts["n"].to_pylist()))
    documents, words = counts.get(DOCUMENTS, 0), counts.get(WORDS, 0)
    weight = np.array([floor(1000 * log((2 * documents + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(items.vocabulary))], dtype=np.int64)
    wanted = context.broadcast((items.terms, [weight[t] * n for t, n in zip(items.terms, items.repeats)]))
    names = part["item_id"].combine_chunks()

    def look(batches):
        best: list[list[tuple]] = [[] for _ in range(len(names))]
        for batch in slices(batches, "text"):
            lists = impact_lists(batch.column("text"), vocabulary.value, documents, words)
            ids = batch.column("doc_id")
            rank = np.empty(len(ids), dtype=np.int64)
            rank[pc.sort_indices(ids, null_placement="at_end").to_numpy()] = np.arange(len(ids))
            for item, (terms, weights) in enumerate(zip(*wanted.value)):
                old = best[item]
                found, scores = best_documents(lists, terms, weights, k, rank, -old[-1][0] if len(old) == k else 0)
                if len(found):
                    new = [(-s, i is None, i) for s, i in zip(scores.tolist(), ids.take(pa.array(found)).to_pylist())]
                    best[item] = sorted(old + new, key=lambda x: (x[0], x[1], x[2] or 0) if x[1] else x)[:k]
        rows = [(item, i, -s) for item, own in enumerate(best) for s, _, i in own]
        if rows:
            item, doc_id, score = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(item, pa.int64()), names.take(pa.array(item)), pa.array(doc_id, ids.type),
                                              pa.array(score, pa.int64())], ["item", "item_id", "doc_id", "score"])

    return docs.mapInArrow(look, kind)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of every item: item_id, rank, doc_id and score.

    ``docs`` has doc_id and text, ``items`` has item_id and text; other columns
    are ignored.  Terms are runs of ASCII letters and digits and of all
    non-ASCII characters, with A-Z lower-cased.  Rank 1 is best, equal scores
    are ordered by doc_id, and a null doc_id comes last.  Documents that share
    no term of weight with an item never appear, nor do null or blank ones.
    Repeated rows of ``docs`` are ranked each; those of ``items`` count once.
    Items are searched for in blocks of bounded size, two passes over the
    documents each.
    """
    docs, items = docs.select("doc_id", "text"), items.select("item_id", "text").distinct()
    kind = StructType([StructField("item", LongType()), items.schema["item_id"], docs.schema["doc_id"], StructField("score", LongType())])
    for field in kind:
        field.nullable = True
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    result = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        found = _best_rows(_search(docs, part, kind, k).withColumn("part", F.spark_partition_id() % PARTS), k, "item", "part")
        found = _best_rows(found, k, "item").select("item_id", "rank", "doc_id", "score")
        result = found if result is None else result.union(found)
    return result
