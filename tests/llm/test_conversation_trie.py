"""The prefix trie against nodes built one by one, on small made-up conversations."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from faena.llm import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, n_convs string"


def _rows() -> list[tuple]:
    # Made-up chats from few turns, so that many begin alike; a third of them are the same.
    pick = random.Random(4)
    rows = []
    for c in range(300):
        talk = ["hi", "hello é", "bye"] if c % 3 == 0 else [f"t{int(pick.paretovariate(1))}" for _ in range(pick.randrange(1, 9))]
        rows += [(c, k, "user" if k % 2 == 0 else "assistant", text, "x") for k, text in enumerate(talk)]
    rows += [(400, None, None, None, "x"), (400, 0, "user", "hi", "x"), (401, 0, "", "", "x"), (401, 1, "user", "hi", "x"),
             (402, 5, "user", "hi", "x"), (402, 5, "user", "hi", "x"), (None, 0, "user", "lost", "x")]
    rows += [(403, k, "user", f"long {k}", "x") for k in range(3000)]
    return rows


def _nodes(paths: dict[int, tuple]) -> set[tuple]:
    members: dict = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    children: dict = {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children.get(path, [])
        leaves[path] = sum(leaves[p] for p in below) or 1
        saved[path] = sum(saved[p] for p in below) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
    return {(min(m), len(path), min(members[path[:-1]]) if path else None, len(m), len(children.get(path, [])), leaves[path], saved[path],
             sha256(",".join(str(c) for c in sorted(m) if len(paths[c]) == len(path)).encode()).hexdigest()) for path, m in members.items()}


def _paths() -> dict[int, tuple]:
    found: dict = {}
    for c, turn, role, text, _ in _rows():
        if c is not None:
            found.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    return {c: tuple((role, text) for _, _, role, text in sorted(turns)) for c, turns in found.items()}


@pytest.mark.parametrize("batch,top", [(10_000, 1 << 20), (7, 12_000)])
def test_nodes_equal_brute_force(spark, monkeypatch, batch, top):
    monkeypatch.setattr(conversation_trie, "LAST_NODES", top)
    rows = spark.createDataFrame(_rows(), SCHEMA).repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        nodes = conversation_trie.prefix_nodes(conversation_trie.turn_codes(rows)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = _nodes(_paths())
    assert len(nodes) == len(want) and set(map(tuple, nodes)) == want


def test_conversations_without_turns_end_at_the_root(spark):
    paths = spark.createDataFrame([(5, []), (3, []), (12, [])], f"conv_id long, {conversation_trie.PATH}")
    assert [tuple(r) for r in conversation_trie.prefix_nodes(paths).collect()] == [
        (3, 0, None, 3, 0, 1, 0, sha256(b"3,5,12").hexdigest())]
    assert conversation_trie.prefix_nodes(paths.where("false")).collect() == []


def test_turns_that_were_never_added_are_not_followed():
    import numpy as np
    turns, first = np.array([0, 1, 0, 2, 5, 9]), np.array([0, 2, 4, 6])
    trie = conversation_trie.pack(turns, first)
    passed = conversation_trie.walk(trie, turns, first)
    assert len(set(passed.tolist())) == 6 and passed[1] == passed[4]
    with pytest.raises(KeyError):
        trie.follow(np.array([0]), np.array([1]))
