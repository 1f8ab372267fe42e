"""The corpus queries over a small folder of made-up tables, column by column against plain Python."""

from __future__ import annotations

import os
import random
import re
import struct
from collections import Counter
from hashlib import sha256
from math import log10
from zlib import crc32

import pytest
from faena.llm import bpe, ngram_model, queries, sharding, toxicity
from tests.llm.test_conversation_trie import _nodes
from tests.llm.test_corpus import _base_spans
from tests.llm.test_search import _ranked

lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text)
digest = lambda text: sha256(text.encode()).hexdigest()
fold = lambda i, n: crc32(str(i).encode()) % n


def _documents() -> list[tuple]:
    # Made-up prose: copies, near copies, a benchmark passage, personal data, bad lines and toxic words ("vile", "grim").
    pick = random.Random(8)
    prose = lambda n: " ".join(f"w{pick.randrange(300)}" for _ in range(n))
    texts = [None, "", " \t", "Ünï one", "mail a@b.org from 10.0.0.1"]
    for k in range(60):
        text = prose(60)
        text = text.replace(" ", "## ") if k % 5 == 0 else text
        texts += [text + " vile grim vile" if k % 4 == 1 else text]
    texts += [texts[7], texts[7], texts[8] + " x", texts[8] + " y", PASSAGE, f"{prose(10)} {PASSAGE}", f"{prose(900)} {PASSAGE}"]
    return [(k, t, "en", "web", len(t or "")) for k, t in enumerate(texts)]


PASSAGE = " ".join(f"Item{k}," for k in range(20))
ITEMS = [(1, PASSAGE), (2, "one ÜNÏ"), (3, None), (4, " ".join(PASSAGE.split()[:15]))]


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    return [(i, t or "") for i, t, *_ in _documents()]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    rows = _documents()
    write("documents", rows, "doc_id long, text string, lang string, source string, n_chars long")
    write("labels", [(i, int("##" not in (t or "")), int("vile" in (t or ""))) for i, t, *_ in rows if i > 4], "doc_id long, quality int, toxic int")
    write("benchmark", ITEMS, "item_id long, text string")
    write("conversations", [(c, t, "user", f"t{(c * t) % 4}") for c in (0, 1, 2, 7, 100, 101, 205) for t in range(c % 5 + 1)],
          "conv_id long, turn long, role string, text string")
    return path


def test_copies_and_shards(spark, folder, docs):
    ids: dict = {}
    for i, text in docs:
        ids.setdefault(text, []).append(i)
    got = {r.doc_id: r for r in queries.duplicate_groups(spark, folder).collect()}
    assert len(got) == len(docs)
    for i, text in docs:
        assert tuple(got[i]) == (i, max(ids[text]), len(ids[text]), i == max(ids[text]), digest(text))
    shards = queries.balanced_shards(spark, folder).collect()
    assert {(r.doc_id, r.size, r.text_crc32, r.law, r.grown_shard) for r in shards} == {
        (i, len(t.encode()) + 8, crc32(t.encode()), "bytes", None) for i, t in docs}


def test_shards_hold_nearly_equal_bytes(spark):
    # Made-up texts, none of which holds much of a shard.
    pick = random.Random(5)
    rows = [(k, "".join(pick.choice("abcd") for _ in range(pick.randrange(20, 200)))) for k in range(3000)]
    sizes: Counter = Counter()
    for r in sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "octet_length(text) + 8L as size"), 6).collect():
        sizes[r.shard] += r["size"]
    assert len(sizes) == 6 and max(sizes.values()) < 1.03 * min(sizes.values())


def test_personal_data_digests(spark, folder, docs):
    for r in queries.personal_data(spark, folder).collect():
        want = _base_spans(dict(docs)[r.doc_id])
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(map(len, want.values()))
        assert r.base_sha256 == digest(",".join(f"{kind}:{a}:{b}" for kind in want for a, b, _ in want[kind]))
        assert r.n_spans == r.n_private + sum(map(len, want.values())) == len(list(filter(None, r.spans.split(","))))


def test_benchmark_digests(spark, folder, docs):
    words = lambda text: re.findall("[0-9a-z\u0080-\U0010ffff]+", lower(text or ""))
    windows = {i: {tuple(words(t)[k:k + 13]) for k in range(max(1, len(words(t)) - 12))} - {()} for i, t in ITEMS}
    for r in queries.benchmark_overlap(spark, folder).collect():
        own, hit, items = words(dict(docs)[r.doc_id]), set(), set()
        for item, these in windows.items():
            for window in these:
                for k in range(len(own) - len(window) + 1):
                    if tuple(own[k:k + len(window)]) == window:
                        items.add(str(item))
                        hit |= set(range(k, k + len(window)))
        assert tuple(r)[:6] == (r.doc_id, len(own), len(hit), len(items), digest(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(own))


def test_folds_and_predictions(spark, folder, docs):
    for found, n, left in ((queries.text_quality, 3, 1), (queries.text_toxicity, 5, 0)):
        rows = found(spark, folder).collect()
        assert {r.doc_id: r.held_out for r in rows} == {i: fold(i, n) == left for i, _ in docs}
        assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in rows)


def test_token_digests(spark, folder, docs):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for r in queries.encoded_texts(spark, folder).collect():
        ids = library.encode(dict(docs)[r.doc_id], add_special_tokens=False).ids
        assert tuple(r) == (r.doc_id, len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), digest(library.decode(ids, skip_special_tokens=False)))


def test_language_model_columns(spark, folder, docs):
    tokens = lambda text: [*re.findall("[^ \t-\r]+", lower(text)), None]
    counts = Counter(w for i, text in docs if fold(i, 7) != 2 for w in tokens(text))
    total = sum(counts.values())
    for r in queries.language_model_scores(spark, folder).collect():
        own = tokens(dict(docs)[r.doc_id])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (fold(r.doc_id, 7) == 2, len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))


def test_near_copies_search_and_conversations(spark, folder, docs):
    both = [{r.doc_id: r.component_id for r in f(spark, folder).collect()} for f in (queries.near_duplicate_components, queries.minhash_components)]
    linked = {i: i for i, _ in docs} | {65: 7, 66: 7, 67: 8, 68: 8}
    assert both == [linked, linked]
    assert sorted(map(tuple, queries.ranked_documents(spark, folder).collect()), key=str) == _ranked(docs, ITEMS, 10)
    own = {c: [("user", f"t{(c * t) % 4}") for t in range(c % 5 + 1)] for c in (0, 1, 2, 7, 100, 101, 205)}
    rebuilt = {c: tuple(own.get(c - c % 100, [])[:fold(c, 6)] + turns[fold(c, 6):]) for c, turns in own.items()}
    assert set(map(tuple, queries.conversation_prefixes(spark, folder).collect())) == _nodes(rebuilt)


def test_operators_take_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, training boolean")
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert toxicity.score_toxicity(empty, None).collect() == bpe.encode_texts(empty, vocabulary).collect() == ngram_model.score_texts(empty).collect() == []
