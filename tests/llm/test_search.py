"""Ranked search against scoring every document, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

from faena.llm import search


def _texts(seed: int, n: int) -> list[str]:
    # Made-up words; low numbers are common.
    pick = random.Random(seed)
    return [" ".join(f"w{int(pick.paretovariate(0.6))}" for _ in range(pick.randrange(1, 60))) for _ in range(n)]


def _ranked(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    terms = lambda text: Counter(re.findall("[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    own = [(i, terms(text)) for i, text in docs]
    n = sum(bool(t) for _, t in own)
    total = sum(sum(t.values()) for _, t in own)
    df = Counter(w for _, t in own for w in t)
    result = []
    for item, text in set(items):
        scored = []
        for i, t in own:
            m = 100 - 75 + 75 * sum(t.values()) * n // max(1, total)
            score = sum(r * floor(1000 * log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * t[w] // (1000 * t[w] + 8 * m))
                        for w, r in terms(text).items() if t[w])
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        result += [(item, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(result, key=str)


def test_best_documents_equal_brute_force(spark, monkeypatch):
    docs = list(enumerate(_texts(1, 400)))
    docs += [(900 + k, docs[7][1]) for k in range(15)]  # ties
    docs += [(None, docs[7][1]), (3, docs[7][1]), (3, docs[7][1]), (800, None), (801, ""), (802, " .,"), (803, "Ünï W1 w1"),
             (804, " ".join(_texts(2, 700)))]
    items = list(enumerate(_texts(3, 30))) + [(50, None), (51, "!"), (52, "unheard"), (53, docs[7][1]), (53, docs[7][1]), (54, "ünï w1 W1")]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, item_id string").repartition(3)
    wanted = spark.createDataFrame(items, "item_id long, text string")
    for k in (1, 10):
        want = _ranked(docs, items, k)
        assert sorted(map(tuple, search.rank_documents(frame, wanted, k).collect()), key=str) == want
    # Items in several passes, documents in many small batches.
    monkeypatch.setattr(search, "BLOCK_BYTES", 2000)
    assert sorted(map(tuple, search.rank_documents(frame, wanted, 10).collect()), key=str) == want


def test_search_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search.rank_documents(docs.where("false"), items).collect() == []
    assert search.rank_documents(docs, items.where("false")).collect() == []
    assert [tuple(r)[:3] for r in search.rank_documents(docs, items).collect()] == [(1, 1, 1)]


def test_search_stops_before_the_ends_of_lists():
    import numpy as np
    import pyarrow as pa
    texts = pa.array(["rare common " * 3] * 3 + ["common" + " filler" * (k % 50) for k in range(3000)])
    items = search.item_terms(pa.array(["rare common"]))
    lists = search.impact_lists(texts, items.vocabulary, 3003, 75_000)
    touched = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            touched.append(np.size(key))
            return super().__getitem__(key)

    lists = lists._replace(doc=lists.doc.view(Watched))
    found, _ = search.best_documents(lists, items.terms[0], np.array([50, 50]), 3, np.arange(3003))
    assert sorted(found.tolist()) == [0, 1, 2] and sum(touched) < 1000
