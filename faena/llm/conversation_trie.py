"""Prefix trie of conversations, built from double-array tries of its parts.

Conversations that begin with the same turns share nodes.  All different ones
are sorted turn by turn and cut into shards, so each shard holds a connected
piece of the trie.  A shard packs its piece into the arrays BASE and CHECK:
from a node in slot s, the turn with number t leads to slot BASE[s] + t, and
CHECK holds s there.  Walking all conversations through the arrays adds up what
each node is asked for.

Only nodes on a shard's first and last conversation can also lie in other
shards.  What a shard knows about those is passed on and merged in the same
way, in fewer and fewer shards, until one holds the top of the trie.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faena.session import materialize

#: Nodes that the last shard may hold.
LAST_NODES = 1 << 20
#: Range of conv_ids whose digits are joined before they are hashed in order.
ID_SPAN = 4096
#: Tasks that rows with the same parent are dealt to, when they look up its conv_id.
PARTS = 64

PATH = "path array<struct<a: long, b: long, n: int>>"
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends_sha256 string, key binary, parent_key binary")
SHARED = f"{PATH}, convs array<long>, lowest array<long>, children array<long>, leaves array<long>, saved array<long>, ends array<string>"
NOBODY = np.iinfo(np.int64).max


class DoubleArray:
    """A trie over numbered turns; slot 0 is its root."""

    def __init__(self) -> None:
        self.base = np.zeros(1024, dtype=np.int64)
        self.check = np.full(1024, -1, dtype=np.int64)
        self.check[0] = 0
        self.top = 1  # everything from here on is free
        self.gaps = np.zeros(0, dtype=np.int64)  # free slots below it

    def _reserve(self, top: int) -> None:
        self.top = max(self.top, top)
        if self.top > len(self.check):
            more = max(len(self.check), self.top - len(self.check))
            self.base = np.append(self.base, np.zeros(more, dtype=np.int64))
            self.check = np.append(self.check, np.full(more, -1))

    def add_only_children(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """One child for each of several nodes, in any free slots."""
        gaps, self.gaps = self.gaps[:len(parents)], self.gaps[len(parents):]
        slots = np.append(gaps, np.arange(self.top, self.top + len(parents) - len(gaps)))
        self._reserve(int(slots.max()) + 1)
        self.base[parents], self.check[slots] = slots - turns, parents

    def add_children(self, parent: int, turns: np.ndarray) -> None:
        """All children of one node, whose sorted turns must fit into free slots together."""
        span = int(turns[-1] - turns[0])
        self._reserve(self.top)
        starts = self.gaps[:64]
        starts = starts[starts + span < len(self.check)]
        fits = (self.check[starts[:, None] + turns - turns[0]] < 0).all(axis=1)
        start = int(starts[fits.argmax()]) if fits.any() else self.top
        slots, old = start + turns - turns[0], self.top
        self._reserve(start + span + 1)
        self.base[parent], self.check[slots] = start - turns[0], parent
        self.gaps = np.append(self.gaps, np.arange(old, self.top))
        self.gaps = self.gaps[self.check[self.gaps] < 0]

    def follow(self, slots: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Slots of the children that ``turns`` lead to."""
        found = self.base[slots] + turns
        if not (self.check[found] == slots).all():
            raise KeyError("a turn that was never added")
        return found


class Paths(NamedTuple):
    """Conversations, one after the other; one of d turns passes d + 1 nodes.

    ``known`` and ``lowest`` tell what they add to each node they pass: members, children,
    leaves and saved tokens below it, and the smallest conv_id.
    """

    turns: np.ndarray  # two hashes of each turn
    length: np.ndarray  # code points of each turn's text
    first: np.ndarray  # where each conversation's turns begin
    known: np.ndarray
    lowest: np.ndarray
    ends: np.ndarray  # digest of the members that end at a node, or None


def levels(first: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each depth, the conversations that have a further turn."""
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    sizes = np.searchsorted(-length[order], -np.arange(length.max(initial=0)))
    for depth, size in enumerate(sizes.tolist()):
        yield depth, order[:size]


def pack(turns: np.ndarray, first: np.ndarray) -> DoubleArray:
    """Trie of conversations given as numbered turns."""
    trie, slots, width = DoubleArray(), np.zeros(len(first) - 1, dtype=np.int64), int(turns.max(initial=0)) + 1
    for depth, rows in levels(first):
        at = turns[first[rows] + depth]
        edges = np.unique(slots[rows] * width + at)
        parent, turn = edges // width, edges % width
        begin = np.flatnonzero(np.append(True, parent[1:] != parent[:-1]))
        count = np.diff(np.append(begin, len(parent)))
        for a, n in zip(begin[count > 1].tolist(), count[count > 1].tolist()):
            trie.add_children(int(parent[a]), turn[a:a + n])
        only = begin[count == 1]
        if len(only):
            trie.add_only_children(parent[only], turn[only])
        slots[rows] = trie.follow(slots[rows], at)
    return trie


def walk(trie: DoubleArray, turns: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Slots of all nodes that the conversations pass, from the root on."""
    nodes = first + np.arange(len(first))
    passed = np.zeros(nodes[-1], dtype=np.int64)
    for depth, rows in levels(first):
        passed[nodes[rows] + depth + 1] = trie.follow(passed[nodes[rows] + depth], turns[first[rows] + depth])
    return passed


def prefix_keys(turns: np.ndarray) -> np.ndarray:
    """A name for each prefix of a conversation."""
    state = blake2b(digest_size=16)
    names = [state.digest()]
    for turn in turns:
        state.update(turn.tobytes())
        names.append(state.digest())
    return np.array(names, dtype=object)


def resolve(paths: Paths, last: bool, named: bool) -> tuple[list[pa.Array], list[tuple]]:
    """Nodes that lie in this shard alone, and what it knows of the others.

    The ``last`` shard has all nodes for itself.  Nodes get their key if they are ``named``.
    """
    first = paths.first
    _, turns = np.unique(paths.turns, axis=0, return_inverse=True)
    trie = pack(turns.ravel(), first)
    passed = walk(trie, turns.ravel(), first)
    begin = first + np.arange(len(first))
    place = np.arange(len(passed)) - np.repeat(begin[:-1], np.diff(begin))
    depth, length = np.zeros(trie.top, dtype=np.int64), np.zeros(trie.top, dtype=np.int64)
    depth[passed], length[passed[place > 0]] = place, paths.length
    known, lowest = np.zeros((trie.top, 4), dtype=np.int64), np.full(trie.top, NOBODY)
    np.add.at(known, passed, paths.known)
    np.minimum.at(lowest, passed, paths.lowest)
    ends = np.full(trie.top, None, dtype=object)
    some = np.flatnonzero(np.not_equal(paths.ends, None))
    ends[passed[some]] = paths.ends[some]

    shared, keys = np.zeros(trie.top, dtype=bool), np.full(trie.top, None, dtype=object)
    edges = [] if last else sorted({0, len(first) - 2})
    for row in range(len(first) - 1) if named else edges:
        keys[passed[begin[row]:begin[row + 1]]] = prefix_keys(paths.turns[first[row]:first[row + 1]])
    for row in edges:
        shared[passed[begin[row]:begin[row + 1]]] = True

    nodes = np.unique(passed)
    nodes = nodes[np.argsort(-depth[nodes], kind="stable")]
    cuts = np.append(np.flatnonzero(np.append(True, np.diff(depth[nodes]) != 0)), len(nodes))
    members, children, leaves, saved = known.T
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        own = nodes[a:b][~shared[nodes[a:b]]]
        leaves[own] += children[own] == 0
        saved[own] += (members[own] - 1) * length[own]
        if depth[nodes[a]]:
            np.add.at(known, trie.check[own], np.stack([np.zeros_like(own), np.ones_like(own), leaves[own], saved[own]], axis=1))
    own = nodes[~shared[nodes]]
    parent = trie.check[own]
    top, asked = depth[own] == 0, shared[parent]
    columns = [pa.array(lowest[own]), pa.array(depth[own]), pa.array(lowest[parent], mask=top | asked),
               *(pa.array(x[own]) for x in (members, children, leaves, saved)), pa.array(ends[own], pa.string()),
               pa.array(keys[own], pa.binary()), pa.array(np.where(asked, keys[parent], None), pa.binary())]
    rest = []
    for row in edges:
        slots = passed[begin[row]:begin[row + 1]]
        told = ~shared[slots]  # by the first conversation already
        part, low = np.where(told[:, None], 0, known[slots]), np.where(told, NOBODY, lowest[slots])
        rest.append((row, low, part, np.where(told, None, ends[slots])))
        shared[slots] = False
    return columns, rest


def _flat(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False)


def _resolved(rows: DataFrame, last: bool, named: bool) -> DataFrame:
    """Nodes of the trie of ``rows``, beside rows that hold what shards share."""
    def shard(batch):
        path = batch.column("path")
        lengths = path.value_lengths().to_numpy()
        first = np.append(0, np.cumsum(lengths))
        a, b, n = (x.to_numpy() for x in path.flatten().flatten())
        if named:
            known = np.stack([_flat(batch.column(c)) for c in ("convs", "children", "leaves", "saved")], axis=1)
            lowest, ends = _flat(batch.column("lowest")), _flat(batch.column("ends"))
        else:
            known = np.zeros((first[-1] + len(path), 4), dtype=np.int64)
            known[:, 0] = np.repeat(batch.column("n_convs").to_numpy(), lengths + 1)
            lowest = np.repeat(batch.column("conv_id").to_numpy(), lengths + 1)
            ends = np.full(len(known), None, dtype=object)
            ends[np.cumsum(lengths + 1) - 1] = batch.column("ends_sha256").to_pylist()
        columns, rest = resolve(Paths(np.stack([a, b], axis=1), n.astype(np.int64), first, known, lowest, ends), last, named)
        yield pa.RecordBatch.from_arrays([*columns, *(pa.nulls(len(columns[0]), t) for t in kinds)], names)
        if rest:
            lists = [[x[0] for x in rest], [x[1] for x in rest], *([x[2][:, k] for x in rest] for k in range(4)), [x[3] for x in rest]]
            row, low, convs, children, leaves, saved, digests = lists
            yield pa.RecordBatch.from_arrays(
                [*(pa.nulls(len(rest), c.type) for c in columns), path.take(pa.array(row)).cast(kinds[0]),
                 *(pa.array(x, t) for x, t in zip((convs, low, children, leaves, saved, digests), kinds[1:]))], names)

    longs = pa.list_(pa.int64())
    kinds = [pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64()), ("n", pa.int32())])), *[longs] * 5, pa.list_(pa.string())]
    names = [part.split()[0] for part in NODE.split(", ")] + ["path", "convs", "lowest", "children", "leaves", "saved", "ends"]

    def look(batches):
        if last:
            whole = pa.Table.from_batches(batches, schema=None) if (batches := list(batches)) else None
            batches = whole.combine_chunks().to_batches() if whole else []
        for batch in batches:
            if len(batch):
                yield from shard(batch)

    return rows.mapInArrow(look, f"{NODE}, {SHARED}")


def turn_codes(conversations: DataFrame) -> DataFrame:
    """Turns of each conversation in order: conv_id and ``path``, with two hashes and the text length of each.

    ``conversations`` has conv_id, turn, role and text.  A null turn comes
    first, and turns of the same number are ordered by their hashes.  A null
    role or text counts as empty.  Rows without a conv_id belong to none.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id is not null").select(
        "conv_id", F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"),
                            F.char_length(text).alias("n")).alias("turn"))
    ordered = F.sort_array(F.collect_list("turn"))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["a"], t["b"], t["n"])).alias("path"))


def different_paths(paths: DataFrame) -> DataFrame:
    """Each different path with n_convs, the smallest conv_id and a digest of all its conv_ids.

    Equal conversations are added up before they are shuffled; their ids are
    joined within ranges, which one task then reads in order without holding them.
    """
    named = paths.select("conv_id", "path", F.xxhash64("path").alias("p"), F.xxhash64(F.lit(1), "path", F.size("path")).alias("q"))
    texts = F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string"))
    spans = named.groupBy("p", "q", F.floor(F.col("conv_id") / ID_SPAN).alias("span")).agg(F.array_join(texts, ",").alias("ids"))

    def digest(batches):
        name, state = None, None
        for batch in batches:
            done = []
            for p, q, ids in zip(*(batch.column(c).to_pylist() for c in ("p", "q", "ids"))):
                if (p, q) == name:
                    state.update(f",{ids}".encode())
                    continue
                if name:
                    done.append((*name, state.hexdigest()))
                name, state = (p, q), sha256(ids.encode())
            yield closed(done)
        if name:
            yield closed([(*name, state.hexdigest())])

    def closed(rows):
        p, q, ends = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(p, pa.int64()), pa.array(q, pa.int64()), pa.array(ends, pa.string())], ["p", "q", "ends_sha256"])

    ends = (spans.repartition("p", "q").sortWithinPartitions("p", "q", "span").select("p", "q", "ids")
            .mapInArrow(digest, "p long, q long, ends_sha256 string"))
    return (named.groupBy("p", "q").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("path").alias("path"))
            .join(ends, ["p", "q"]).drop("p", "q"))


def prefix_nodes(paths: DataFrame) -> DataFrame:
    """Nodes of the trie over all conversations: one row for each different beginning.

    ``paths`` has a row per conversation: conv_id and ``path`` as in
    :func:`turn_codes`; an empty path is a conversation without turns.  Returns
    conv_id (the smallest member), depth, parent_conv_id (the parent's conv_id;
    null for the root), n_convs (members), n_children, n_leaves (nodes without
    children in the subtree), saved_tokens (code points that need not be stored
    again, over the subtree) and ends_sha256, a digest of the members that end
    there.  Without conversations there is no node.  The turns of one
    conversation, some 30 bytes each, must fit into one task.
    """
    rows, named, done = different_paths(paths), False, []
    while True:
        size = rows.agg(F.sum(F.size("path") + 1)).first()[0] or 0 if named else None
        last = named and size <= LAST_NODES
        rows = rows.repartition(1) if last else rows.repartitionByRange("path")
        found = materialize(_resolved(rows.sortWithinPartitions("path"), last, named))
        done.append(found.where("path is null").select([part.split()[0] for part in NODE.split(", ")]))
        if last:
            break
        rows, named = found.where("path is not null").select([part.split()[0] for part in SHARED.replace(PATH, "path ").split(", ")]), True
    nodes = done[0]
    for more in done[1:]:
        nodes = nodes.union(more)
    # Very many nodes can have the same parent, so its row goes to several tasks.
    parents = nodes.where("key is not null").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found"),
                                                    F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    asking = nodes.where("parent_key is not null").withColumn("part", F.pmod("conv_id", F.lit(PARTS)).cast("int"))
    asking = asking.join(parents, ["parent_key", "part"]).withColumn("parent_conv_id", F.col("found"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")]
    return nodes.where("parent_key is null").select(columns).union(asking.select(columns))
