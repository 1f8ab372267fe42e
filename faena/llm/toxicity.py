"""Toxic passages by maximum-scoring segments.

Every word has a score: its log-odds in toxic over other texts, smoothed by a
Dirichlet prior in proportion to the word's share of both, or those of its
beginning if they are higher.  One linear scan of
a text finds all its maximal segments, runs of words that score high together.
Extreme-value statistics tell how high the best segment of a harmless text of
the same length may score by chance, and so which segments are significant.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faena.llm.words import ALPHANUMERIC, LOWER, hashed_words, mix, slices, utf8
from faena.session import materialize

#: Labelled documents that a fit uses at most.
FIT_DOCUMENTS = 20_000
#: Word counters; words share them by hash, so the model has a fixed size.
COUNTERS = 1 << 20
#: Letters of the beginnings of words that count as tokens, too.
BEGINNINGS = (4, 5)
#: Words that the prior adds to each side, as a share of all words.
PRIOR_SHARE = 0.1
#: Standard errors that a word's log-odds must exceed to count.
CERTAINTY = 3.0
#: Log-odds below which a word says nothing.
LEAST_ODDS = 1.0
#: Score of a word that says nothing; it ends segments in the long run.
DRIFT = -0.05


class ToxicityModel(NamedTuple):
    """Word scores, and how a text's best segment maps to a probability."""

    scores: np.ndarray
    slope: float
    offset: float


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counters of every word and of its beginnings, where each text's words begin, and each word's first byte.

    Beginnings of words carry over to their other forms.
    """
    words, first, begin = hashed_words(data, offsets, ALPHANUMERIC)
    found = [words]
    room = np.diff(np.append(begin, len(data)))
    padded = np.concatenate([LOWER[data], np.zeros(max(BEGINNINGS), dtype=np.uint8)])
    for length in BEGINNINGS:
        code, inside = np.full(len(begin), length, dtype=np.uint64), np.ones(len(begin), dtype=bool)
        for k in range(length):
            letter = padded[begin + k]
            inside &= (k < room) & ALPHANUMERIC[letter]
            code = code * np.uint64(256) + np.where(inside, letter, 0).astype(np.uint64)
        found.append(mix(code))
    return (np.stack(found) >> np.uint64(16)).astype(np.int64) & (COUNTERS - 1), first, begin


def word_scores(toxic: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Log-odds of each counter, drawn towards zero by its uncertainty."""
    total = toxic + other
    prior = PRIOR_SHARE * total
    a, b = toxic + prior, other + prior
    seen = total > 0
    odds = np.zeros(len(total))
    a, b = a[seen], b[seen]
    every_a, every_b = toxic.sum() + prior.sum(), other.sum() + prior.sum()
    delta = np.log(a / np.maximum(every_a - a, 1)) - np.log(b / np.maximum(every_b - b, 1))
    margin = CERTAINTY * np.sqrt(1 / a + 1 / b)
    sure = np.maximum(0, np.abs(delta) - margin)
    odds[seen] = np.where(sure >= LEAST_ODDS, np.sign(delta) * sure, 0)
    return odds.astype(np.float32)


def maximal_segments(scores: np.ndarray) -> list[tuple[float, int, int]]:
    """All maximal scoring segments (score, first, end) of a sequence, in linear time.

    Runs without a positive score are crossed in one step.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
    found: list[tuple[float, float, int, int]] = []  # sum before, sum after, first, end
    lower: list[int] = []  # the last earlier segment that starts at a lower sum
    for k in np.flatnonzero(scores > 0).tolist():
        left, right, first = float(sums[k]), float(sums[k + 1]), k
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][0] >= left:
                j = lower[j]
            if j < 0 or found[j][1] >= right:
                break
            left, first = found[j][0], found[j][2]
            del found[j:], lower[j:]
        found.append((left, right, first, k + 1))
        lower.append(j)
    return [(right - left, first, end) for left, right, first, end in found]


def surprise(best: np.ndarray, words: np.ndarray) -> np.ndarray:
    """How far a best segment exceeds what chance yields in so many words.

    Word scores are log-likelihood ratios, so the best of n chance segments
    follows an extreme-value law around log(n).
    """
    return best - np.log(words + 1.0)


def _scored(texts: pa.Array, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[list[tuple[float, int, int]]]]:
    """Best segment score, word count and all segments (score, first and end character) of each text."""
    data, offsets = utf8(texts)
    tokens, first, begin = _tokens(data, offsets)
    each = scores[tokens].max(axis=0) + DRIFT
    best, passages = np.zeros(len(offsets) - 1), []
    for k, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        segments = maximal_segments(each[a:b])
        best[k] = max((s for s, _, _ in segments), default=0.0)
        start = int(offsets[k])
        spans = []
        for score, low, high in segments:
            head, last = int(begin[a + low]), int(begin[a + high - 1])
            stop = int(begin[a + high]) if a + high < b else int(offsets[k + 1])
            before = len(data[start:head].tobytes().decode())
            passage = data[head:stop].tobytes().decode()
            tail = len(data[last:stop].tobytes().decode())
            length = len(passage) - tail
            while length < len(passage) and (passage[length].isascii() is False or passage[length].isalnum()):
                length += 1
            spans.append((score, before, before + length))
        passages.append(spans)
    return best, np.diff(first).astype(np.float64), passages


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, documents: int = FIT_DOCUMENTS) -> ToxicityModel | None:
    """Learn word scores and their calibration from labelled texts.

    ``labels`` has doc_id and ``toxic`` (0 or 1).  At most ``documents`` of its
    rows are used, chosen by a hash of their id.  The result is None if there
    is no labelled text.
    """
    sample = labels.select("doc_id", "toxic").dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(documents)
    texts = materialize(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic"))

    def count(batches):
        sides = np.zeros((2, COUNTERS), dtype=np.int64)
        for batch in slices(batches, "text"):
            tokens, first, _ = _tokens(*utf8(batch.column("text")))
            toxic = np.repeat(batch.column("toxic").to_numpy() == 1, np.diff(first))
            for side, own in enumerate((~toxic, toxic)):
                sides[side] += np.bincount(tokens[:, own].ravel(), minlength=COUNTERS)
        used = np.flatnonzero(sides.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sides[1, used]), pa.array(sides[0, used])], ["counter", "toxic", "other"])

    counts = (texts.mapInArrow(count, "counter long, toxic long, other long")
              .groupBy("counter").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).toArrow())
    toxic, other = np.zeros(COUNTERS), np.zeros(COUNTERS)
    toxic[counts["counter"].to_numpy()] = counts["toxic"].to_numpy()
    other[counts["counter"].to_numpy()] = counts["other"].to_numpy()
    scores = word_scores(toxic, other)

    def measure(batches):
        for batch in slices(batches, "text"):
            best, words, _ = _scored(batch.column("text"), scores)
            yield pa.RecordBatch.from_arrays([pa.array(surprise(best, words)), batch.column("toxic").cast(pa.float64())], ["x", "toxic"])

    measured = texts.mapInArrow(measure, "x double, toxic double").toArrow()
    if not measured.num_rows:
        return None
    return ToxicityModel(scores, *logistic(measured["x"].to_numpy(), measured["toxic"].to_numpy()))


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a small penalty."""
    design, theta = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
        slope = design.T @ (p - y) + ridge * theta
        bend = (design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        theta -= np.linalg.solve(bend, slope)
    return max(0.0, float(theta[0])), float(theta[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and its significant ``toxic_passages``, for every row.

    A passage is (score, start, end) in characters, end exclusive; it is
    significant if chance alone would rarely reach its score in a text of that
    length.  A null text counts as empty; an empty text has no passage and gets
    the score of a text without toxic words.  Without a model every score is 0.
    Existing columns of these names are replaced.
    """
    docs = docs.drop("toxicity", "toxic_passages")
    added = "toxicity double, toxic_passages array<struct<score: double, start: long, end: long>>"
    span = pa.list_(pa.struct([("score", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))
    shared = docs.sparkSession.sparkContext.broadcast(model and tuple(model))

    def score(batches):
        model = shared.value and ToxicityModel(*shared.value)
        for batch in slices(batches, "text"):
            if model is None:
                result, spans = np.zeros(batch.num_rows), [[]] * batch.num_rows
            else:
                best, words, passages = _scored(batch.column("text"), model.scores)
                result = 1 / (1 + np.exp(-np.clip(model.slope * surprise(best, words) + model.offset, -30, 30)))
                spans = [[{"score": s, "start": a, "end": b} for s, a, b in found if s > np.log(n + 1.0)]
                         for found, n in zip(passages, words)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(result), pa.array(spans, span)],
                                             [*batch.schema.names, "toxicity", "toxic_passages"])

    schema = StructType([*docs.schema.fields, *StructType.fromDDL(added).fields])
    return docs.mapInArrow(score, schema)
