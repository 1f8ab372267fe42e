"""Links between sets of shingles, from rows that name what sets may have in common.

A posting puts a set under a key; sets that link share a key at least.  The
sets under a key are a list.  Every list of two or more gives one row per
member, never one per pair, and equal lists count once.  A cheap test then
connects the members of a list that may link.  What is connected is compared
exactly, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faena.llm.words import mix, slices
from faena.session import materialize

#: Members of a list that are tested against each other in one task.  Longer lists come in pieces, all
#: members of which are connected without a test: the exact comparison then tells them apart.
PIECE = 1024
#: Sets of one batch under one key of which more than one is sent on; the others are tied to the first.
BATCH_PIECE = 64
#: Shingles and sets of one side of a block that is compared in one task.
BLOCK_SHINGLES = 1 << 20
BLOCK_SETS = 2048
#: Fewest and most marks, as powers of two; 2**26 take 8 MB.
MARKS = (20, 26)
#: Tasks that the rows of one group are dealt to.
PARTS = 64

POSTING = "key long, set_id long, tied boolean"


def with_totals(rows: DataFrame, key: str, member: str, totals: dict[str, tuple[Callable[[Column], Column], Column]]) -> DataFrame:
    """``rows`` with totals over all rows of the same ``key``: name, (sum or minimum, column).

    Rows are summed up by key and part first, and a group of very many rows is
    dealt to several tasks by ``member``.
    """
    rows = rows.withColumn("part", F.pmod(F.xxhash64(member), F.lit(PARTS)).cast("int"))
    parts = rows.groupBy(key, "part").agg(*(f(column).alias(name) for name, (f, column) in totals.items()))
    groups = parts.groupBy(key).agg(*(f(F.col(name)).alias(name) for name, (f, _) in totals.items()), F.collect_list("part").alias("parts"))
    return rows.join(groups.select(key, *totals, F.explode("parts").alias("part")), [key, "part"]).drop("part")


def marks_of(ids: DataFrame) -> np.ndarray:
    """Marks of all ids of a table with one long column, for :func:`may_hold`.

    Their number grows with the table, up to a fixed size, so that few other
    ids seem to be in it.
    """
    name, = ids.columns
    size = 1 << min(MARKS[1], max(MARKS[0], (16 * ids.count()).bit_length()))
    found = (ids.selectExpr(f"cast(shiftright({name} & {size - 1}, 6) as int) as place", f"shiftleft(1L, cast({name} & 63 as int)) as mark")
             .groupBy("place").agg(F.bit_or("mark").alias("marks")).toArrow())
    marks = np.zeros(size // 64, dtype=np.int64)
    marks[found["place"].to_numpy()] = found["marks"].to_numpy()
    return marks


def may_hold(marks: np.ndarray, ids):
    """Whether ids may be among those marked; True for all that are."""
    place = ids & (64 * len(marks) - 1)
    return (marks[place >> 6] >> (place & 63)) & 1 == 1


def posting_batch(keys: np.ndarray, owners: np.ndarray) -> pa.RecordBatch:
    """Postings of one batch of sets.

    Under a key of very many sets only the first one stays; the others are tied
    to it by a key of their own.
    """
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    begin = np.flatnonzero(np.append(len(keys) > 0, keys[1:] != keys[:-1]))
    length = np.diff(np.append(begin, len(keys)))
    long, head = np.repeat(length > BATCH_PIECE, length), np.repeat(owners[begin], length)
    first = np.zeros(len(keys), dtype=bool)
    first[begin] = True
    ties = np.unique(np.stack([head[long & ~first], owners[long & ~first]], axis=1), axis=0)
    tie_keys = mix(ties[:, 0].view(np.uint64) * np.uint64(3) + ties[:, 1].view(np.uint64)) if len(ties) else keys[:0]
    keep = ~long | first
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate([keys[keep], tie_keys, tie_keys]).view(np.int64)), pa.array(np.concatenate([owners[keep], ties[:, 0], ties[:, 1]])),
        pa.array(np.append(np.zeros(keep.sum(), dtype=bool), np.ones(2 * len(ties), dtype=bool)))], ["key", "set_id", "tied"])


def runs(batches: Iterator[pa.RecordBatch], key: str, limit: int) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Batches sorted by ``key``, cut so that the rows of a key stay together.

    A key of more than ``limit`` rows comes in pieces that all begin with its
    first row; True marks such a piece.
    """
    rest, goes_on = None, False
    for batch in batches:
        if not len(batch):
            continue
        batch = pa.concat_batches([rest, batch]) if rest is not None else batch
        keys = batch.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield batch.slice(0, last), goes_on
            goes_on = False
        rest = batch.slice(last)
        if len(rest) > limit:
            yield rest, True
            rest, goes_on = rest.slice(0, 1), True
    if rest is not None:
        yield rest, goes_on


def candidate_lists(postings: DataFrame) -> DataFrame:
    """Members of every different list, as (list, set_id), and sets that are connected without a test, as (set_id, other)."""
    def gather(batches):
        for batch, goes_on in runs(batches, "key", PIECE):
            keys, sets, tied = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "set_id", "tied"))
            fresh = np.append(True, (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1]))
            keys, sets, tied = keys[fresh], sets[fresh], tied[fresh]
            begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            length = np.diff(np.append(begin, len(keys)))
            tie = np.logical_or.reduceat(tied, begin) | (length > PIECE)
            tie[0] |= goes_on
            names = np.add.reduceat(mix(sets.view(np.uint64)), begin)
            once = np.zeros(len(begin), dtype=bool)
            once[np.unique(names, return_index=True)[1]] = True
            lists = np.repeat((length > 1) & ~tie & once, length)
            ties = np.repeat((length > 1) & tie, length)
            ties[begin] = False
            none = lambda n: pa.nulls(n, pa.int64())
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([pa.array(np.repeat(names, length)[lists].view(np.int64)), none(ties.sum())]),
                pa.array(np.append(sets[lists], sets[ties])),
                pa.concat_arrays([none(lists.sum()), pa.array(np.repeat(sets[begin], length)[ties])])], ["list", "set_id", "other"])

    return (postings.repartition("key").sortWithinPartitions("key", "set_id")
            .mapInArrow(gather, "list long, set_id long, other long").distinct())


def forest(size: int, close: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Fewest edges that connect what ``close`` connects among ``size`` members.

    ``close(k, others)`` tells which of the others may link with member k.
    """
    edges, waiting, rest = [], [], np.arange(size)
    while len(rest):
        if not waiting:
            waiting, rest = [int(rest[0])], rest[1:]
            continue
        k = waiting.pop()
        hit = close(k, rest)
        found = rest[hit].tolist()
        edges += [(k, x) for x in found]
        waiting += found
        rest = rest[~hit]
    return edges


def candidate_edges(lists: DataFrame, sets: DataFrame, test: Callable[[pa.RecordBatch], list[tuple[int, int]]]) -> DataFrame:
    """Edges (a, b) that connect all sets that may link.

    ``sets`` has set_id and what ``test`` needs; that gets the members of one
    list and returns edges between its rows.
    """
    def connect(batches):
        for batch, _ in runs(batches, "list", 2 * PIECE):
            keys = batch.column("list").to_numpy()
            begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])).tolist()
            found = [(a + x, a + y) for a, b in zip(begin, [*begin[1:], len(keys)]) for x, y in test(batch.slice(a, b - a))]
            names = batch.column("set_id").to_numpy()
            ends = np.array(found, dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(names[ends[:, 0]]), pa.array(names[ends[:, 1]])], ["a", "b"])

    lists = materialize(lists)
    tested = (lists.where("list is not null").select("list", "set_id").join(sets, "set_id")
              .repartition("list").sortWithinPartitions("list").mapInArrow(connect, "a long, b long"))
    return tested.union(lists.where("list is null").select("set_id", "other"))


def links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Edges that connect the sets that are connected by links.

    A set is compared with all others at once, by the lists of its shingles.
    Sets that it links with need no further comparison among themselves.
    """
    sizes = np.array([len(s) for s in sets])
    _, shingle, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)[np.argsort(shingle, kind="stable")]
    first, begin = np.append(0, np.cumsum(sizes)), np.cumsum(df) - df

    def close(k: int, rest: np.ndarray) -> np.ndarray:
        own = shingle[first[k]:first[k + 1]]
        own = own[df[own] > 1]
        n = df[own]
        places = np.repeat(begin[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
        common = np.bincount(owner[places], minlength=len(sets))[rest]
        return common * (100 + percent) >= percent * (sizes[rest] + sizes[k])

    return forest(len(sets), close)


def exact_links(docs: DataFrame, groups: DataFrame, describe: Callable[[pa.Array], Iterator[tuple[int, np.ndarray]]], percent: int) -> DataFrame:
    """Exact links within each group, as (a, b) rows that connect what is linked.

    ``groups`` has set_id, doc_id (whose text holds the set), n and root, and
    ``describe`` yields the name and the sorted shingles of each text.  A group
    of many shingles is cut into parts, and each two parts meet in one task, so
    no task holds more than two parts.
    """
    spark = docs.sparkSession
    wanted = spark.sparkContext.broadcast(marks_of(groups.select("set_id")))

    def ship(batches):
        for batch in slices(batches, "text"):
            rows, names, sets = [], [], []
            for k, (name, s) in enumerate(describe(batch.column("text"))):
                if len(s) and may_hold(wanted.value, name):
                    rows.append(k)
                    names.append(name)
                    sets.append(s.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows, pa.int64())),
                                              pa.array(names, pa.int64()), pa.array(sets, pa.binary())], ["doc_id", "set_id", "shingles"])

    def compare(group: pa.Table) -> pa.Table:
        names = group["set_id"].to_numpy()
        _, once = np.unique(names, return_index=True)
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in group["shingles"].take(pa.array(once))]
        ends = np.array(links(sets, percent), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": names[once][ends[:, 0]], "b": names[once][ends[:, 1]]})

    shipped = docs.select("doc_id", "text").mapInArrow(ship, "doc_id long, set_id long, shingles binary")
    dealt = with_totals(groups, "root", "set_id", {"shingles": (F.sum, F.col("n")), "members": (F.sum, F.lit(1))})
    dealt = dealt.withColumn("blocks", F.ceil(F.greatest(F.col("shingles") / BLOCK_SHINGLES, F.col("members") / BLOCK_SETS)).cast("int"))
    dealt = dealt.withColumn("block", F.expr("cast(pmod(xxhash64(set_id), blocks) as int)"))
    dealt = dealt.select(F.col("set_id").alias("wanted_id"), F.col("doc_id").alias("wanted_doc"), "root", "block",
                         F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
    return (shipped.join(dealt, (F.col("set_id") == F.col("wanted_id")) & F.col("doc_id").eqNullSafe(F.col("wanted_doc")))
            .select("set_id", "shingles", "root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
            .groupBy("root", "low", "high").applyInArrow(compare, "a long, b long"))
