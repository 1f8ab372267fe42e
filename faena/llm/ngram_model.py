"""Language-model scores from a smoothed n-gram automaton with backoff.

Each n-gram seen in training is a state, and an arc that leads there from the
state of its first words.  A word that a state has no arc for is reached over
failure arcs, each of which drops the oldest word of the state and multiplies a
weight.  A text is read once from left to right: the state is its longest known
context, and log-probabilities add up.

The automaton is never held in one place.  Documents are dealt into blocks.
Each block asks for the counts of its own n-grams, which are added up over the
whole corpus in shards, and is then scored with its own part of the automaton.
Most n-grams of a corpus are rare, so the questions outweigh the texts.  They are
sent as compressed lists, which take a third of the room of single rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faena.llm.words import SPACED, hashed_runs, hashed_words, slices, utf8

#: Text bytes of a block on average; a block is scored in one task.
BLOCK_BYTES = 12 << 20
#: Bits that an n-gram's name has beyond those that number all n-grams of the training texts.
SPARE_BITS = 24
#: Hash of the end of a text, which is counted as a token.
END = np.uint64(0x2545F4914F6CDD1D)


class Totals(NamedTuple):
    """Training tokens, distinct ones, and those that occur once."""

    tokens: int
    distinct: int
    single: int


def with_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed tokens of all texts, each closed by an end, and where each text begins."""
    words, first, _ = hashed_words(*utf8(texts), SPACED)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def grams(tokens: np.ndarray, first: np.ndarray, order: int) -> list[np.ndarray]:
    """For n from 1 to ``order``: the n-gram that ends at each token, 0 where the text has fewer before it."""
    place = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
    found = []
    for n in range(1, order + 1):
        run = np.zeros(len(tokens), dtype=np.uint64)
        run[n - 1:] = hashed_runs(tokens, n)
        found.append(np.where(place >= n - 1, run, np.uint64(0)))
    return found


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, those of equal significance together."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T), codec="zstd", asbytes=True)


def unpack(data: bytes, kind: type, size: int) -> np.ndarray:
    width = np.dtype(kind).itemsize
    plain = pa.decompress(data, size * width, codec="zstd")
    return np.ascontiguousarray(np.frombuffer(plain, np.uint8).reshape(width, -1).T).view(kind).ravel()


def pack_sorted(names: np.ndarray) -> bytes:
    """Sorted names by what each adds to the one before."""
    return pack(np.diff(names, prepend=np.uint64(0)))


def unpack_sorted(data: bytes, size: int) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64, size), dtype=np.uint64)


def word_totals(docs: DataFrame) -> Totals:
    """Totals over the tokens of all rows of ``docs`` marked for ``training``."""
    def count(batches):
        for batch in slices(batches, "text"):
            tokens, _ = with_ends(batch.column("text"))
            words, n = np.unique(tokens, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    row = (docs.where("training").select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
           .agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1)).first())
    return Totals(*(x or 0 for x in row))


class Automaton(NamedTuple):
    """Weights of one block's states and arcs, by n-gram; all are log10."""

    known: np.ndarray  # whether training has the n-gram
    arc: np.ndarray  # of the arc that ends in it
    failure: np.ndarray  # of the arc that drops its oldest word
    unseen: float  # of any word that training lacks


def build_automaton(counts: np.ndarray, place: np.ndarray, totals: Totals, strength: float) -> Automaton:
    """Automaton of the n-grams that occur in a block.

    ``counts`` has their counts in training and ``place[n]`` the (n + 1)-gram
    that ends at each token.  The root gives unseen words the share of words
    seen once.  A state mixes its own counts with ``strength`` parts of the
    state that it fails to.
    """
    unseen = (totals.single + 1) / (totals.tokens + 2)
    weight = np.zeros(len(counts))
    weight[place[0]] = (1 - unseen) * counts[place[0]] / max(1, totals.tokens)
    for shorter, longer in zip(place, place[1:]):
        at = np.flatnonzero(counts[longer] > 0)
        # The arc starts in the n-gram that ends one token earlier.
        weight[longer[at]] = (counts[longer[at]] + strength * weight[shorter[at]]) / (counts[shorter[at - 1]] + strength)
    with np.errstate(divide="ignore"):
        return Automaton(counts > 0, np.log10(weight), np.log10(strength / (counts + strength)), float(np.log10(unseen)))


def traverse(automaton: Automaton, place: np.ndarray, first: np.ndarray) -> np.ndarray:
    """log10 probability of each token, reading every text from its first token on.

    All texts and tokens move at once: the state before a token is the longest
    known n-gram that ends at the token before it.
    """
    score, waiting = np.zeros(place.shape[1]), np.ones(place.shape[1], dtype=bool)
    inside = np.ones(len(score), dtype=bool)
    inside[first[:-1]] = False
    for shorter, longer in zip(place[-2::-1], place[:0:-1]):
        state = np.append(shorter[:1], shorter[:-1])
        here = waiting & inside & automaton.known[state]
        found = here & automaton.known[longer]
        score[found] += automaton.arc[longer[found]]
        waiting &= ~found
        failed = here & ~found
        score[failed] += automaton.failure[state[failed]]
    words = place[0][waiting]
    score[waiting] += np.where(automaton.known[words], automaton.arc[words], automaton.unseen)
    return score


def score_texts(docs: DataFrame, order: int = 3, strength: float = 20.0) -> DataFrame:
    """Score every text with a model learned from the rows marked for ``training``.

    ``docs`` has doc_id, text and the boolean ``training``; other columns are
    ignored.  Returns doc_id, training, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (log10 probability under add-one
    unigrams) and score, for every row.  A null text counts as empty and holds
    just its end.  Without training rows every token is unseen.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("training", F.lit(False)).alias("training"))
    totals = word_totals(docs)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = shards = 1 + size // BLOCK_BYTES
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)))

    shift = np.uint64(max(0, 64 - SPARE_BITS - (order * totals.tokens).bit_length()))

    def own_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct n-grams of a block, sorted, their place at every token and order, and where texts begin."""
        tokens, first = with_ends(texts)
        every = np.concatenate(grams(tokens, first, order)) >> shift
        names, place = np.unique(every, return_inverse=True)
        return names, place.reshape(order, -1), first

    edges = np.array([k * (1 << 64) // shards for k in range(1, shards)], dtype=np.uint64) >> shift

    def ask(group: pa.Table) -> pa.Table:
        names, place, first = own_grams(group["text"].combine_chunks())
        training = np.repeat(group["training"].to_numpy(), np.diff(first))
        counts = np.bincount(place[:, training].ravel(), minlength=len(names)).astype(np.uint32)
        cuts = np.concatenate([[0], np.searchsorted(names, edges), [len(names)]])
        asked = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "block": pa.array(np.full(len(asked), group["block"][0].as_py())), "shard": pa.array(asked), "n": pa.array(np.diff(cuts)[asked]),
            "names": pa.array([pack_sorted(names[cuts[k]:cuts[k + 1]]) for k in asked], pa.binary()),
            "counts": pa.array([pack(counts[cuts[k]:cuts[k + 1]]) for k in asked], pa.binary())})

    def answer(group: pa.Table) -> pa.Table:
        sizes = group["n"].to_pylist()
        names = np.concatenate([unpack_sorted(x.as_py(), n) for x, n in zip(group["names"], sizes)])
        counts = np.concatenate([unpack(x.as_py(), np.uint32, n) for x, n in zip(group["counts"], sizes)])
        _, place = np.unique(names, return_inverse=True)
        total = np.bincount(place, weights=counts).astype(np.uint64)[place]
        parts = np.split(total, np.cumsum(sizes)[:-1])
        return pa.table({"block": group["block"], "shard": group["shard"], "n": group["n"], "totals": pa.array(map(pack, parts), pa.binary())})

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        names, place, first = own_grams(texts["text"].combine_chunks())
        answers = answers.sort_by("shard")
        counts = np.concatenate([unpack(x.as_py(), np.uint64, n) for x, n in zip(answers["totals"], answers["n"].to_pylist())]).astype(np.float64)
        counts[names == 0] = 0
        automaton = build_automaton(counts, place, totals, strength)
        add = lambda x: np.add.reduceat(x, first[:-1])
        n, own = np.diff(first), counts[place[0]]
        base = add(np.log10(own + 1)) - n * np.log10(totals.tokens + totals.distinct + 1)
        return pa.table({
            "doc_id": texts["doc_id"], "training": texts["training"], "n_tokens": pa.array(n), "n_known": pa.array(add((own > 0).astype(np.int64))),
            "train_tokens": pa.array(np.full(len(n), totals.tokens)), "base_score": pa.array(base),
            "score": pa.array(add(traverse(automaton, place, first)))})

    asked = dealt.groupBy("block").applyInArrow(ask, "block long, shard long, n long, names binary, counts binary")
    answers = asked.groupBy("shard").applyInArrow(answer, "block long, shard long, n long, totals binary")
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
