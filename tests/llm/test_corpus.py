"""Corpus operators against brute force and exact round trips, on small made-up texts.

The rows include null, empty and blank texts, a very long one, repeated rows,
a null id and a column whose name the operators use themselves.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F
from faena.llm import bpe, decontamination, exact_dedup, linking, minhash, ngram_model, pii, quality, sharding, token_counts, toxicity
from faena.llm.near_duplicates import boundary, drop_near_duplicates, near_duplicates, subset_count

SCHEMA = "doc_id long, text string, shard string"


def _words(seed: int, n: int, size: int = 400) -> list[str]:
    pick = random.Random(seed)
    return [f"w{pick.randrange(size)}" for _ in range(n)]


def _rows() -> list[tuple]:
    """Made-up documents: copies, near copies at several distances, and odd rows."""
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "One"), (5, "two words"), (None, "no id here at all")]
    for group in range(6):
        base = _words(group, 30 + 40 * group)
        for copy in range(8):
            own = list(base)
            for k in range(copy // 2):
                own[(7 * k + copy) % len(own)] = f"x{group}{copy}{k}"
            rows.append((100 * group + copy + 10, " ".join(own)))
    rows += [(900 + k, " ".join(_words(50 + k % 3, 9 + k % 4, 12))) for k in range(12)]
    rows += [(999, " ".join(_words(99, 20_000))), (10, rows[7][1]), (10, rows[7][1])]
    return [(i, text, "x") for i, text in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _components(width: int, percent: int) -> dict:
    sets, root = [], []
    for _, text, _ in _rows():
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    root = list(range(len(sets)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root[find(a)] = find(b)
    ids = [row[0] for row in _rows()]
    lowest: dict = {}
    for k, i in enumerate(ids):
        if i is not None:
            lowest[find(k)] = min(lowest.get(find(k), i), i)
    return {i: (len(s), lowest.get(find(k))) for k, (i, s) in enumerate(zip(ids, sets))}


@pytest.mark.parametrize("width,percent", [(4, 85), (2, 80), (1, 60)])
def test_near_duplicate_components_equal_brute_force(docs, width, percent):
    got = near_duplicates(docs, width, percent).collect()
    assert len(got) == len(_rows())
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _components(width, percent)


@pytest.mark.parametrize("width,percent", [(5, 85), (2, 80)])
def test_minhash_components_equal_brute_force(docs, empty, width, percent):
    got = minhash.minhash_duplicates(docs, width, percent).collect()
    assert len(got) == len(_rows())
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _components(width, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert minhash.minhash_duplicates(empty).collect() == []


def test_candidates_are_dropped_by_their_posterior():
    import numpy as np
    pick = np.random.default_rng(1)
    base = pick.integers(0, 1 << 63, 2000).astype(np.uint64)
    sets = [base, np.append(base[:1900], base[:100] + np.uint64(1)), np.append(base[:1000], base[1000:] + np.uint64(1))]
    found = minhash.signatures([np.sort(s) for s in sets])
    # Similarities are 0.90, 0.33 and, of the last two, 0.33.
    assert abs((found[0] == found[1]).mean() - 0.905) < 0.1 and abs((found[0] == found[2]).mean() - 1 / 3) < 0.15
    assert minhash.may_link(found, 85) == [(0, 1)]
    least = minhash.least_agreements(85)
    assert list(least) == sorted(least) and 0 < least[0] < 0.85 * minhash.BATCH


def test_long_lists_lose_no_link(spark, docs, monkeypatch):
    # Lists and groups come in pieces.
    monkeypatch.setattr(linking, "PIECE", 3)
    monkeypatch.setattr(linking, "BLOCK_SETS", 5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    try:
        for found in (near_duplicates(docs, 4, 85), minhash.minhash_duplicates(docs, 4, 85)):
            assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == _components(4, 85)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_a_key_of_many_sets_is_thinned_out():
    import numpy as np
    keys, owners = np.repeat(np.array([7, 8, 9], dtype=np.uint64), [100, 2, 1]), np.append(np.arange(100), [1, 2, 3])
    lists: dict = {}
    for row in linking.posting_batch(keys, owners).to_pylist():
        lists.setdefault((row["key"], row["tied"]), []).append(row["set_id"])
    assert lists.pop((7, False)) == [0] and lists.pop((8, False)) == [1, 2] and lists.pop((9, False)) == [3]
    assert sorted(lists.values()) == [[0, k] for k in range(1, 100)]


def test_near_duplicates_leave_one_of_each_component(docs, empty):
    kept = [r.doc_id for r in drop_near_duplicates(docs, 4, 85).collect()]
    want = _components(4, 85)
    assert set(kept) == {i for i, (n, low) in want.items() if not n or low == i or i is None}
    assert near_duplicates(empty).collect() == []


def test_near_duplicates_tell_rows_of_one_or_no_id_apart(spark):
    # Made-up rows: two texts share the id 2, and some have none.
    copy, other = _words(1, 100), _words(2, 100)
    near = lambda words, k: " ".join([*words[:-1], f"x{k}"])
    rows = [(1, near(copy, 0)), (2, near(copy, 1)), (2, " ".join(_words(3, 100))), (2, ""), (2, None), (None, near(copy, 2)),
            (None, near(other, 0)), (None, near(other, 1)), (None, " "), (5, near(_words(4, 100), 0)), (5, near(_words(4, 100), 1))]
    kept = [(r.doc_id, r.text) for r in drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    for stays in (0, 2, 3, 4, 8):
        assert kept.count(rows[stays]) == 1
    assert rows[1] not in kept and rows[5] not in kept
    assert sum(r in kept for r in rows[6:8]) == sum(r in kept for r in rows[9:]) == 1 and len(kept) == 7


def test_texts_without_near_duplicates_are_not_joined(docs):
    plan = drop_near_duplicates(docs, 4, 85)._jdf.queryExecution().optimizedPlan()
    assert plan.nodeName() == "Union"
    assert "Join" not in plan.children().apply(0).toString()


def test_marks_grow_with_the_number_of_ids(spark):
    marks = linking.marks_of(spark.range(300_000).selectExpr("xxhash64(id) as id"))
    ids = np.array([r.h for r in spark.range(310_000).selectExpr("xxhash64(id) as h").toLocalIterator()])
    held = linking.may_hold(marks, ids)
    assert held[:300_000].all() and held[300_000:].mean() < 0.1


def test_boundary_grows_with_the_cost_of_lists():
    import numpy as np
    even, skewed = np.full(1000, 5), np.full(1000, 5)
    skewed[0] = 5000
    assert 1 <= boundary(even, 85) <= boundary(skewed, 85)
    assert subset_count(13, 85) == 14


def test_exact_duplicates_keep_the_largest_id(docs, empty):
    texts: dict = {}
    for i, text, _ in _rows():
        texts.setdefault(text or "", []).append(-1 if i is None else i)
    # Short hashes make different blocks clash, which must not merge texts.
    for options in ({}, {"block_bytes": 16, "hash_bits": 6}):
        names: dict = {}
        for r in exact_dedup.identify(docs, **options).collect():
            names.setdefault(r.identity, []).append(-1 if r.doc_id is None else r.doc_id)
        assert sorted(map(sorted, names.values())) == sorted(map(sorted, texts.values()))
    rows = exact_dedup.exact_duplicates(docs).collect()
    assert sum(r.kept for r in rows) == len(texts)
    assert {(r.keep_id, r.group_size) for r in rows if r.keep_id} == {(max(i), len(i)) for i in texts.values() if max(i) > 0}
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.text or "" for r in left.collect()) == sorted(texts)
    assert exact_dedup.exact_duplicates(empty).collect() == []


def test_shards_are_even_and_keep_copies_together(docs, empty):
    rows = sharding.assign_shards(docs, 3, tolerance=0.05).collect()
    assert len(rows) == len(_rows())
    by_text, slots = {}, {}
    for r in rows:
        by_text.setdefault(r.text or "", set()).add(r.shard)
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(empty, 3).collect() == []


def test_personal_data_positions(spark, empty):
    # Made-up addresses, numbers and credentials.
    text = 'é a.b@x.org, 10.0.0.1 or 999.1.1.1; 4111 1111 1111 1111 +44 (20) 7946-0000 token = "9f86d081884c7d659a2f"'
    rows = [(1, text, ""), (2, None, ""), (3, "9" * 200_000, ""), (4, "a" * 200_000 + "@", "")]
    found = {r.doc_id: r for r in pii.find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    for kind, value in (("email", "a.b@x.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
                        ("phone", "+44 (20) 7946-0000"), ("private", "9f86d081884c7d659a2f")):
        assert [(s.value, text[s.start:s.end]) for s in found[1][kind]] == [(value, value)]
        assert not found[2][kind] and not found[4][kind]
    assert pii.find_personal_data(empty).collect() == []


def test_words_that_announce_private_values(spark):
    announcing = ["the password: ", "API_KEY = ", "Contraseña «", "mot de passe : ", "SCHLÜSSEL-Nr. ", "Passport number ", "x (tel) ", "my_token="]
    others = ["monkey ", "hotel: ", "pineapple ", "version ", "", "password was changed on "]
    rows = spark.createDataFrame([(t,) for t in announcing + others], "t string")
    assert [r.t for r in rows.where(F.regexp_like("t", F.lit(pii.ANNOUNCED))).collect()] == announcing


def _base_spans(text: str) -> dict[str, list]:
    """The exact rules, one match after the other."""
    digits = lambda v: re.sub("[^0-9]", "", v)

    def luhn(n):
        return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(n))) % 10 == 0

    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda v: True),
             "ip": (r"[0-9]+(?:\.[0-9]+){3}", lambda v: all(int(x) < 256 for x in v.split("."))),
             "card": (r"[0-9](?:[ -]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
             "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15)}
    return {kind: [(m.start(), m.end(), m[0]) for m in re.finditer(pattern, text) if valid(m[0])] for kind, (pattern, valid) in rules.items()}


def test_personal_data_equals_brute_force(spark):
    # Made-up texts of pieces that touch and overlap, and one of very many addresses.
    pick = random.Random(11)
    pieces = ["a.b@x.org", "@", "10.0.0.1", "1.2.3.4.5", "300.1.1.1", "4111 1111 1111 1111", "+44 (20) 7946-0000", "+", "é🙂", " ", "x", ".", "-", "12",
              "token=9f86d081884c7d659a2f", "123-45-6789"]
    texts = ["".join(pick.choice(pieces) for _ in range(pick.randrange(1, 25))) for _ in range(400)] + ["192.168.10.20 " * 100_000]
    found = pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in found:
        want = _base_spans(texts[r.doc_id])
        assert {kind: [tuple(s) for s in r[kind]] for kind in want} == want
        taken = [s for kind in want for s in want[kind]]
        if len(taken) < 1000:
            assert all(s.end <= a or b <= s.start for s in r.private for a, b, _ in taken)
        assert all(s.value == texts[r.doc_id][s.start:s.end] for s in r.private)


def test_benchmark_matches_equal_brute_force(spark, docs, empty):
    rows = _rows()
    items = [(1, " ".join(rows[20][1].split()[3:25])), (2, "TWO words!"), (3, None), (4, " ".join(_words(7, 40)))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = set()
    for _, text in items:
        words = re.findall("[0-9a-z]+", (text or "").lower())
        windows |= {tuple(words[k:k + 13]) for k in range(max(1, len(words) - 12))} if words else set()
    want = Counter()
    for i, text, _ in rows:
        words, hit = re.findall("[0-9a-z]+", (text or "").lower()), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
        want[(i, len(words), len(hit), bool(hit) and 20 * len(hit) >= len(words))] += 1
    found = decontamination.find_contamination(docs, benchmark).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, r.contaminated) for r in found) == want
    assert any(r.contaminated for r in found)
    assert decontamination.find_contamination(empty, benchmark).collect() == []


def test_texts_that_repeat_themselves_are_searched_in_bounded_memory(spark):
    # Made-up texts: one word very often, and three words in turn.
    docs = spark.createDataFrame([(1, "again " * 100_000), (2, "a b c " * 30_000), (3, "again " * 12)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "again " * 1000), (2, "b c a " * 300), (3, "b c a " * 300)], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_contamination(docs, items).collect()}
    assert [tuple(m) for m in found[1].matches] == [("1", 0, 100_000)] and found[1].n_hit == 100_000
    assert sorted(tuple(m) for m in found[2].matches) == [("2", 0, 90_000), ("3", 0, 90_000)] and found[2].n_hit == 90_000
    assert not found[3].contaminated


def test_token_counts_equal_the_tokenizers_library(spark, empty):
    import tiktoken
    ranks = token_counts.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=token_counts.SPLIT, mergeable_ranks=ranks, special_tokens={})
    long = [" " * 20_000, "a" + " " * 20_000, "a" + " \n\t" * 7000 + "b", "a" + " " * 15_000 + "\nb c", "\u00a0" * 12_000 + "é " + " " * 11_000 + "!"]
    texts = [None, "", " ", "Don't we'll", *long, *(text for _, text, _ in _rows())]
    rows = spark.createDataFrame([(k, t, "") for k, t in enumerate([*texts, " " * 1_000_000])], SCHEMA)
    got = sorted(r.n_tokens for r in token_counts.token_lengths(rows, ranks).collect())
    want = sorted([*(len(library.encode_ordinary(t or "")) for t in texts), 1_000_000])
    assert got == want
    assert token_counts.length_report(token_counts.token_lengths(empty, ranks)).collect() == []


def test_encoding_equals_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    pick = random.Random(3)
    signs = "ab'séÉßΣσİ٣½漢字🙂́ \t\r\n  .,!?-_<|>09"
    texts = [None, "", " ", "Don't we'll", "a <|endoftext|> b<|startoftext|>", "x" * 20_000, "ΑΣ ΑΣ."]
    texts += ["".join(pick.choice(signs) for _ in range(pick.randrange(60))) for _ in range(300)]
    rows = spark.createDataFrame([(k, t, "") for k, t in enumerate(texts)], SCHEMA)
    vocabulary = bpe.read_vocabulary(path)
    assert bpe.encode_texts(rows, vocabulary, decode=False).columns == [*rows.columns, "ids"]
    for r in bpe.encode_texts(rows, vocabulary).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert (r.ids, r.decoded) == (ids, library.decode(ids, skip_special_tokens=False)), repr(r.text)


def test_context_limits_equal_direct_sums(spark):
    lengths = [0, 0, 3, 3, 5, 2000, 5000]
    report = token_counts.length_report(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect()
    assert {r.n_tokens: (r.n_docs, r.tokens_kept, r.docs_over) for r in report} == {
        limit: (lengths.count(limit), sum(min(n, limit) for n in lengths), sum(n > limit for n in lengths)) for limit in set(lengths)}


def test_model_scores_add_up(spark, docs):
    training = docs.selectExpr("doc_id", "text", "coalesce(doc_id % 3, 0) != 2 as training")
    counts = Counter()
    for i, text, _ in _rows():
        if (i or 0) % 3 != 2:
            counts.update([*(text or "").lower().split(), None])
    total, distinct = sum(counts.values()), len(counts)
    texts = {i: (text or "").lower().split() for i, text, _ in _rows()}
    for r in ngram_model.score_texts(training).collect():
        words = [*texts[r.doc_id], None]
        assert r.n_tokens == len(words) and r.n_known == sum(counts[w] > 0 for w in words)
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 1) / (total + distinct + 1)) for w in words))
        assert r.score < 0


def test_model_scores_use_two_words_of_context(spark, docs):
    texts = [((i or 0) % 3 != 2, [*(text or "").lower().split(), None]) for i, text, _ in _rows()]
    counts = Counter(tuple(words[k:k + n]) for training, words in texts if training for n in (1, 2, 3) for k in range(len(words) - n + 1))
    single = [c for gram, c in counts.items() if len(gram) == 1]
    unseen = (single.count(1) + 1) / (sum(single) + 2)

    def score(words):
        total = 0.0
        for k, word in enumerate(words):
            p = (1 - unseen) * counts[word,] / sum(single) if counts[word,] else unseen
            for n in range(1, min(k, 2) + 1):
                p = (counts[tuple(words[k - n:k + 1])] + 20 * p) / (counts[tuple(words[k - n:k])] + 20)
            total += log10(p)
        return total

    training = docs.selectExpr("doc_id", "text", "coalesce(doc_id % 3, 0) != 2 as training")
    got = sorted(r.score for r in ngram_model.score_texts(training).collect())
    assert got == pytest.approx(sorted(score(words) for _, words in texts))


def test_segments_equal_brute_force():
    import numpy as np
    pick = random.Random(5)
    for _ in range(200):
        scores = np.array([pick.choice([-3.0, -1.0, -1.0, 2.0, 5.0]) for _ in range(pick.randrange(1, 14))])
        found = toxicity.maximal_segments(scores)
        sums = [scores[a:b].sum() for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        assert max([s for s, _, _ in found], default=0.0) == max(0.0, *sums)
        assert all(s == scores[a:b].sum() for s, a, b in found)
        assert all(b <= c for (_, _, b), (_, c, _) in zip(found, found[1:]))


def test_quality_learns_from_long_texts(spark):
    # Made-up texts of 100 lines; lines of signs are of low quality.
    docs = spark.createDataFrame([(k, "\n".join(w + "##" * (k % 2) for w in _words(k, 100)), "") for k in range(40)], SCHEMA)
    chain = quality.fit_quality(docs, docs.selectExpr("doc_id", "int(1 - doc_id % 2) as quality"))
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in quality.score_quality(docs, chain).collect())


def test_line_marginals_equal_brute_force():
    import itertools
    import numpy as np
    pick = np.random.default_rng(2)
    lengths = [1, 4, 2, 6]
    first, features = np.append(0, np.cumsum(lengths)), pick.normal(size=(sum(lengths), 3))
    chain = quality.Chain(np.array([1.0, -0.5, 0.3]), 0.8)
    good, agree = quality.marginals(chain, features, first)
    stay = 1 / (1 + np.exp(-0.8))
    for a, b in zip(first, first[1:]):
        total, ones, same = 0.0, np.zeros(b - a), np.zeros(b - a)
        for states in itertools.product((0, 1), repeat=int(b - a)):
            equal = np.array([False, *(x == y for x, y in zip(states, states[1:]))])
            weight = np.exp((features[a:b] @ chain.weights)[np.array(states) == 1].sum()) * stay ** equal.sum() * (1 - stay) ** (b - a - 1 - equal.sum())
            total, ones, same = total + weight, ones + weight * np.array(states), same + weight * equal
        assert np.allclose(good[a:b], ones / total) and np.allclose(agree[a:b], same / total)


def test_quality_tells_lines_of_mixed_texts_apart(spark):
    import numpy as np
    import pyarrow as pa
    # Made-up texts: a bad one consists of signs in its second half only.
    half = lambda k, bad: "\n".join(w + "##" * (bad and n >= 10) for n, w in enumerate(_words(k, 20)))
    docs = spark.createDataFrame([(k, half(k, k % 2 == 1), "") for k in range(60)], SCHEMA)
    chain = quality.fit_quality(docs, docs.selectExpr("doc_id", "int(1 - doc_id % 2) as quality"))
    own, _, first = quality.line_features(pa.array([half(99, True)]))
    good, _ = quality.marginals(chain, quality.with_neighbours(own, first), first)
    assert good[:9].min() > 0.5 > good[11:].max() and np.ptp(good) > 0.5
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in quality.score_quality(docs, chain).collect())


def test_classifiers_tell_held_out_texts_apart(spark, empty):
    # "vile" and "grim" are stand-ins for toxic words; lines of signs are of low quality.
    rows, labels = [], []
    for k in range(400):
        words = _words(k, 60)
        if k % 4 == 0:
            words[10], words[20] = "vile", "grim"
        text = " ".join(w + "##" for w in words) if k % 5 == 0 else " ".join(words[:30]) + "\n" + " ".join(words[30:])
        rows.append((k, text, ""))
        labels.append((k, int(k % 5 != 0), int(k % 4 == 0)))
    docs = spark.createDataFrame([*rows, (1000, None, ""), (1001, "", "")], SCHEMA)
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    seen = labels.where("doc_id < 300")
    good = {r.doc_id: r.score for r in quality.score_quality(docs, quality.fit_quality(docs, seen)).collect()}
    toxic = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, seen)).collect()}
    for k in range(300, 400):
        assert (good[k] >= 0.5) == (k % 5 != 0)
        assert (toxic[k].toxicity >= 0.5) == (k % 4 == 0)
    assert all(0 <= s <= 1 for s in good.values()) and len(good) == len(toxic) == 402
    assert quality.score_quality(empty, None).collect() == []
    assert quality.fit_quality(docs, labels.where("false")) is None
    assert toxicity.fit_toxicity(docs, labels.where("false")) is None
