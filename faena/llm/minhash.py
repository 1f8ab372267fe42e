"""Near duplicates by MinHash, with candidates verified one batch of hashes at a time.

The chance that one MinHash of two sets agrees is their Jaccard similarity.
Bands of hashes bring similar sets together.  Their signatures are then
compared batch by batch: after each one, the hashes that agreed so far give the
posterior of the similarity, and a candidate is dropped once it exceeds the
limit with less than the chosen miss probability.  The full sets of all that
survive are compared exactly, so no link is wrong, and a link is missed with
about that probability.
"""

from __future__ import annotations

from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faena.llm.linking import POSTING, candidate_edges, candidate_lists, forest, posting_batch
from faena.llm.near_duplicates import first_of_component, named_sets
from faena.llm.words import mix, slices
from faena.session import materialize

#: Hashes of a signature, and of one band.  A pair of 85 % similarity shares no band with a chance of 4e-7.
HASHES = 125
BAND = 5
#: Hashes that are compared before a candidate is judged again.
BATCH = 25
#: Posterior chance of a link below which a candidate is dropped.
MISS = 1e-6

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of hashes for each set, none of which is empty."""
    shingles, begin = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    found = np.empty((len(sets), HASHES), dtype=np.uint32)
    for k, factor in enumerate(_FACTORS):
        found[:, k] = np.minimum.reduceat(reordered(shingles, factor), begin) >> np.uint64(32)
    return found


def reordered(shingles: np.ndarray, factor: np.uint64) -> np.ndarray:
    """Shingles in an order of their own for each odd factor."""
    values = shingles * factor
    return (values ^ (values >> np.uint64(29))) * factor


def band_keys(found: np.ndarray) -> np.ndarray:
    """One key for each band of each signature."""
    keys = np.zeros((len(found), HASHES // BAND), dtype=np.uint64) + np.arange(HASHES // BAND, dtype=np.uint64)
    for k in range(BAND):
        keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + found[:, k::BAND])
    return keys


@lru_cache
def least_agreements(percent: int) -> tuple[int, ...]:
    """How many hashes must agree after each batch for a candidate to stay.

    With s of m hashes agreeing and every similarity as likely before, the
    posterior is Beta(s + 1, m - s + 1); the chance that it exceeds t is that
    of at most s successes in m + 1 trials of chance t.
    """
    t, least = percent / 100, []
    for m in range(BATCH, HASHES + 1, BATCH):
        chance, s = 0.0, -1
        while chance < MISS:
            s += 1
            chance += comb(m + 1, s) * t ** s * (1 - t) ** (m + 1 - s)
        least.append(s)
    return tuple(least)


def may_link(found: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Edges that connect the sets of which no batch of hashes rules a link out."""
    def close(k: int, rest: np.ndarray) -> np.ndarray:
        alive, agreed = np.arange(len(rest)), np.zeros(len(rest), dtype=np.int64)
        for a, least in zip(range(0, HASHES, BATCH), least_agreements(percent)):
            agreed = agreed + (found[rest[alive], a:a + BATCH] == found[k, a:a + BATCH]).sum(axis=1)
            alive, agreed = alive[agreed >= least], agreed[agreed >= least]
        hit = np.zeros(len(rest), dtype=bool)
        hit[alive] = True
        return hit

    return forest(len(found), close)


def minhash_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Component of every document: the smallest doc_id it reaches by links.

    A document is the set of its distinct runs of ``width`` words, or of its
    whole text if that has fewer; two link if they share ``percent`` of all
    shingles of both.  Returns doc_id, n_shingles, component_id and ``kept``
    (the document that names its component) for each row of ``docs``, which
    needs ``doc_id`` (long) and ``text``; other columns are ignored.  A null or
    blank text links with nothing and is kept.  Repeated rows share a component,
    and each that bears its name is kept.  A null doc_id takes part, but names a
    component only if no other document in it has an id.
    """
    def describe(batches):
        for batch in slices(batches, "text"):
            named = list(named_sets(batch.column("text"), width))
            full = [s for _, s in named if len(s)]
            found = iter(signatures(full)) if full else iter(())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("text_hash"), pa.array([name for name, _ in named], pa.int64()),
                pa.array([len(s) for _, s in named], pa.int64()),
                pa.array([next(found).tobytes() if len(s) else None for _, s in named], pa.binary())],
                ["doc_id", "text_hash", "set_id", "n", "signature"])

    def post(batches):
        for batch in batches:
            names = batch.column("set_id").to_numpy()
            if len(names):
                keys = band_keys(np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(-1, HASHES))
                yield posting_batch(keys.ravel(), np.repeat(names, keys.shape[1]))

    members = materialize(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        describe, "doc_id long, text_hash long, set_id long, n long, signature binary"))
    sets = materialize(members.where("n > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("signature").alias("signature"),
        F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")).alias("first")))
    lists = candidate_lists(sets.select("set_id", "signature").mapInArrow(post, POSTING))
    edges = candidate_edges(lists, sets.select("set_id", "signature"), lambda rows: may_link(
        np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint32).reshape(-1, HASHES), percent))
    component = F.coalesce("first.doc_id", "doc_id")
    return first_of_component(docs, members, sets, edges, width, percent).select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
