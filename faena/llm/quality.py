"""Text quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its features describe its own characters and words
and those of the lines before and after it, and the chain ties neighbouring
lines together.  The mean probability that a document's lines are good, weighted
by their length, is its share of good text, from which its score follows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faena.llm.toxicity import logistic
from faena.llm.words import SPACED, hashed_words, slices, utf8

#: Least length-weighted share of good lines in a text labelled good, and the greatest in a bad one.
GOOD_SHARE, BAD_SHARE = 0.9, 0.2
#: Labelled documents that a fit uses at most.
FIT_DOCUMENTS = 4000

_SIGNS = np.zeros(256)
_SIGNS[33:48] = _SIGNS[58:65] = _SIGNS[91:97] = _SIGNS[123:127] = 1
_CAPITALS = np.zeros(256)
_CAPITALS[65:91] = 1
_DIGITS = np.zeros(256)
_DIGITS[48:58] = 1

OWN_FEATURES = 7


class Chain(NamedTuple):
    """Weights of the good state over the bad one, and the pull between neighbours.

    ``slope`` and ``offset`` turn the log-odds of a text's share of good lines into those of its label.
    """

    weights: np.ndarray
    stay: float
    slope: float = 1.0
    offset: float = 0.0


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, its length, and where each text's lines begin.

    An empty text is one empty line.
    """
    # A closing line break makes every line end with one.
    data, offsets = utf8(pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), ""), *(pa.scalar(x, pa.large_string()) for x in ("", "\n"))))
    end = np.flatnonzero(data == 10)
    begin = np.concatenate([[0], end[:-1] + 1]).astype(np.int64)[:len(end)]
    size = (end - begin).astype(np.float64)

    def share(table: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(table[data])])
        return (total[end] - total[begin]) / np.maximum(size, 1)

    words, word_first, _ = hashed_words(data, np.append(begin, len(data)), SPACED)
    count = np.diff(word_first).astype(np.float64)
    again = np.zeros(len(words) + 1)
    again[2:] = np.cumsum(words[1:] == words[:-1]) if len(words) else again[2:]
    echo = (again[word_first[1:]] - again[np.minimum(word_first[:-1] + 1, word_first[1:])]) / np.maximum(count, 1)
    own = np.stack([np.log1p(size) / 8, 4 * share(_SIGNS), 2 * share(_CAPITALS), 4 * share(_DIGITS),
                    size / np.maximum(count, 1) / 16, 2 * echo, (count == 0).astype(np.float64)], axis=1)
    return np.minimum(own, 4.0), size, np.searchsorted(end, offsets)


def with_neighbours(own: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Own features, those of the previous and of the next line (0 beyond a text's ends), and a constant."""
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.concatenate([own, before, after, np.ones((len(own), 1))], axis=1)


def marginals(chain: Chain, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and that it agrees with the line before it.

    Forward-backward over all texts at once, step by step along the lines.
    """
    pull = features @ chain.weights
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    start, length = first[:-1][order], length[order]
    steps = int(length[0]) if len(length) else 0
    active = np.searchsorted(-length, -np.arange(steps), side="left")
    stay = 1 / (1 + np.exp(-chain.stay))
    forward, backward = np.empty(len(pull)), np.zeros(len(pull))
    # Log-odds of the good state, passed from line to line.
    def passed(odds: np.ndarray) -> np.ndarray:
        good = 1 / (1 + np.exp(-np.clip(odds, -60, 60)))
        through = stay * good + (1 - stay) * (1 - good)
        return np.log(through) - np.log1p(-through)

    for t in range(steps):
        at = start[:active[t]] + t
        forward[at] = pull[at] + (passed(forward[at - 1]) if t else 0)
    for t in range(steps - 2, -1, -1):
        at = start[:active[t + 1]] + t
        backward[at] = passed(pull[at + 1] + backward[at + 1])
    good = 1 / (1 + np.exp(-np.clip(forward + backward, -60, 60)))
    agree = np.zeros(len(pull))
    inner = np.ones(len(pull), dtype=bool)
    inner[start[length > 0]] = False
    at = np.flatnonzero(inner)
    a = 1 / (1 + np.exp(-np.clip(forward[at - 1], -60, 60)))
    b = 1 / (1 + np.exp(-np.clip(pull[at] + backward[at], -60, 60)))
    same, other = stay * (a * b + (1 - a) * (1 - b)), (1 - stay) * (a * (1 - b) + (1 - a) * b)
    agree[at] = same / (same + other)
    return good, agree


def line_targets(good: np.ndarray, weight: np.ndarray, first: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """What each line should be, so that the shares of good text explain the labels.

    Where the length-weighted share of good lines is not one of the label's, the
    log-odds of all lines of the text are moved by the same amount until it is.
    So lines that look good in a bad text stay better than its others.
    """
    length = np.diff(first)
    own = np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])
    wanted = np.where(labels > 0, np.maximum(own, GOOD_SHARE), np.minimum(own, BAD_SHARE))
    odds = np.clip(np.log(good + 1e-9) - np.log1p(1e-9 - good), -15, 15)
    low, high = np.full(len(labels), -40.0), np.full(len(labels), 40.0)
    total = np.add.reduceat(weight, first[:-1])
    for _ in range(30):
        middle = (low + high) / 2
        moved = 1 / (1 + np.exp(-np.clip(odds + np.repeat(middle, length), -60, 60)))
        less = np.add.reduceat(moved * weight, first[:-1]) / total < wanted
        low, high = np.where(less, middle, low), np.where(less, high, middle)
    return moved


def fit_chain(own: np.ndarray, size: np.ndarray, first: np.ndarray, labels: np.ndarray, *, steps: int = 50, rounds: int = 4, ridge: float = 1e-3) -> Chain:
    """Weights that explain the labels of texts by their lines, whose own labels are unknown.

    At first each line carries the label of its text.  Later rounds fit the
    chain to what the round before makes of the lines.
    """
    features = with_neighbours(own, first)
    length = np.diff(first)
    truth = np.repeat(labels.astype(np.float64), length)
    share = np.repeat(1 / np.maximum(length, 1), length)
    inner = np.ones(len(truth), dtype=bool)
    inner[first[:-1]] = False
    theta = np.zeros(features.shape[1] + 1)
    speed, power = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps * rounds + 1):
        good, agree = marginals(Chain(theta[:-1], theta[-1]), features, first)
        if step > steps and step % steps == 1:
            truth = line_targets(good, size + 1.0, first, labels)
        before = np.append(0, truth[:-1])
        slope = np.append((features * ((good - truth) * share)[:, None]).sum(axis=0),
                          ((agree - truth * before - (1 - truth) * (1 - before)) * share)[inner].sum())
        slope = slope / len(labels) + ridge * theta
        speed, power = 0.9 * speed + 0.1 * slope, 0.99 * power + 0.01 * slope ** 2
        theta -= 0.3 * (speed / (1 - 0.9 ** step)) / (np.sqrt(power / (1 - 0.99 ** step)) + 1e-8)
    chain = Chain(theta[:-1], float(theta[-1]))
    return Chain(*chain[:2], *logistic(share_odds(chain, features, size, first), labels.astype(np.float64)))


def share_odds(chain: Chain, features: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Log-odds of each text's length-weighted share of good lines."""
    good, _ = marginals(chain, features, first)
    weight = size + 1.0
    share = np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])
    return np.log(share + 1e-6) - np.log(1 - share + 1e-6)


def fit_quality(docs: DataFrame, labels: DataFrame, *, documents: int = FIT_DOCUMENTS) -> Chain | None:
    """Fit the chain on labelled texts.

    ``labels`` has doc_id and ``quality`` (0 or 1).  At most ``documents`` of
    its rows are used, chosen by a hash of their id, whatever the length of
    their texts.  The result is None if there is no labelled text.
    """
    sample = labels.select("doc_id", "quality").dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(documents)
    chosen = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
              .orderBy(F.xxhash64("doc_id"), "text").limit(documents).toArrow())
    if not chosen.num_rows:
        return None
    own, size, first = line_features(chosen["text"])
    return fit_chain(own, size, first, chosen["quality"].to_numpy())


def score_quality(docs: DataFrame, chain: Chain | None) -> DataFrame:
    """doc_id and ``score`` for every row: how likely its text is good, from 0 to 1.

    A null text counts as empty, and an empty text is scored as one empty line.
    Without a fitted chain every score is 0.5.  Other columns are ignored.
    """
    def score(batches):
        for batch in slices(batches, "text"):
            own, size, first = line_features(batch.column("text"))
            if chain is None:
                result = np.full(batch.num_rows, 0.5)
            else:
                odds = share_odds(chain, with_neighbours(own, first), size, first)
                result = 1 / (1 + np.exp(-np.clip(chain.slope * odds + chain.offset, -60, 60)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(result)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
