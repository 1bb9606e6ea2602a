"""Document quality from a chain of good and bad lines.

A linear-chain conditional random field labels each line of a text from its
own features and those of the lines beside it. A document's score is the
probability that a line is good, averaged over its lines by their length.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER = string.ascii_uppercase.encode()
_LETTERS = string.ascii_letters.encode()
_DIGITS = string.digits.encode()
_MARKS = bytes(b for b in string.punctuation.encode() if b not in b".,'-")
FEATURES = 16


def line_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each line of a text, and the lines' lengths (1 at least)."""
    lines = text.split(b"\n")
    rows, seen = [], set()
    for line in lines:
        size, words = len(line) or 1, line.split()
        count = len(words)
        distinct = len(set(words)) / count if count else 1.0
        letters = size - len(line.translate(None, _LETTERS)) if line else 0
        upper = (size - len(line.translate(None, _UPPER))) / letters if letters else 0.0
        marks = (len(line) - len(line.translate(None, _MARKS))) / size
        digits = (len(line) - len(line.translate(None, _DIGITS))) / size
        long = len(line) / count if count else 0.0
        rows.append((
            1.0, not count, np.log1p(count) / 5, distinct, distinct < 0.7 and count > 10, distinct < 0.4 and count > 10, distinct < 0.1 and count > 10,
            min(upper, 1.0), upper > 0.5, marks, marks > 0.05, digits, digits > 0.2, long > 12, line in seen and count > 0, line.rstrip()[-1:] in b".!?",
        ))
        seen.add(line)
    return np.array(rows, np.float32), np.array([len(line) or 1 for line in lines], np.int64)


def with_neighbours(own: np.ndarray) -> np.ndarray:
    """Each line's features, then those of the line before and the line after (0 where there is none)."""
    none = np.zeros((1, own.shape[1]), own.dtype)
    return np.hstack([own, np.vstack([none, own[:-1]]), np.vstack([own[1:], none])])


class Chains:
    """Several texts' lines, ordered by place, so that one step handles that place in all texts."""

    def __init__(self, features: list[np.ndarray]):
        self.sizes = np.array([len(f) for f in features])
        self.order = np.argsort(-self.sizes, kind="stable")
        place = np.concatenate([np.arange(n) for n in self.sizes[self.order]])
        self.by_place = np.argsort(place, kind="stable")
        self.rows = np.concatenate([with_neighbours(features[k]) for k in self.order])[self.by_place]
        self.text = np.repeat(self.order, self.sizes[self.order])[self.by_place]
        self.ends = np.concatenate(([0], np.cumsum(np.bincount(place))))


def _through(odds: np.ndarray, to_good: tuple[float, float], to_bad: tuple[float, float]) -> np.ndarray:
    """The log odds beside a line whose own are ``odds``; each pair is the weight from good and from bad."""
    return np.logaddexp(to_good[0] + odds, to_good[1]) - np.logaddexp(to_bad[0] + odds, to_bad[1])


@dataclass
class LineModel:
    """``weights`` of a good line's features; ``change[i, j]`` of state j after state i (0 bad, 1 good)."""

    weights: np.ndarray
    change: np.ndarray

    def messages(self, chains: Chains) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log odds of good: each line's own, with all lines before it, and of all lines after it."""
        own = chains.rows @ self.weights
        before, after, c, ends = own.copy(), np.zeros_like(own), self.change, chains.ends
        for k in range(1, len(ends) - 1):
            n = ends[k + 1] - ends[k]
            before[ends[k] : ends[k + 1]] += _through(before[ends[k - 1] : ends[k - 1] + n], (c[1, 1], c[0, 1]), (c[1, 0], c[0, 0]))
        for k in range(len(ends) - 2, 0, -1):
            n = ends[k + 1] - ends[k]
            after[ends[k - 1] : ends[k - 1] + n] = _through(own[ends[k] : ends[k + 1]] + after[ends[k] : ends[k + 1]], (c[1, 1], c[1, 0]), (c[0, 1], c[0, 0]))
        return own, before, after

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        """The length-weighted probability of good lines, for each text. Null counts as empty."""
        if not texts:
            return np.array([])
        found = [line_features(t or b"") for t in texts]
        chains = Chains([f for f, _ in found])
        _, before, after = self.messages(chains)
        good = 1 / (1 + np.exp(-np.clip(before + after, -50, 50)))
        lengths = np.concatenate([found[k][1] for k in chains.order])[chains.by_place]
        return np.bincount(chains.text, good * lengths, len(texts)) / np.bincount(chains.text, lengths, len(texts))


def fit_line_model(texts: list[bytes], good: np.ndarray, steps: int = 100, penalty: float = 1e-3) -> LineModel:
    """Maximises the likelihood that a text's lines are all as the text is labelled.

    Each text weighs the same, however many lines it has, and so does each label.
    """
    chains = Chains([line_features(t)[0] for t in texts])
    model = LineModel(np.zeros(3 * FEATURES), np.zeros((2, 2)))
    share = np.where(good, 0.5 / max(1, good.sum()), 0.5 / max(1, (~good).sum()))
    weight = (share / chains.sizes)[chains.text]
    truth = good[chains.text].astype(float)
    ends = chains.ends
    later = np.arange(ends[1], ends[-1])
    # The line before each later one lies as far into the place before.
    earlier = later - np.repeat(np.diff(ends)[:-1], np.diff(ends)[1:])
    flat = np.zeros(3 * FEATURES + 4)
    mean, spread = np.zeros_like(flat), np.zeros_like(flat)
    for step in range(1, steps + 1):
        own, before, after = model.messages(chains)
        likely = 1 / (1 + np.exp(-np.clip(before + after, -50, 50)))
        slope = np.zeros((2, 2))
        if len(later):
            joint = np.stack([i * before[earlier] + j * (own + after)[later] + model.change[i, j] for i in (0, 1) for j in (0, 1)])
            joint = np.exp(joint - joint.max(0))
            slope = ((joint / joint.sum(0)) @ weight[later]).reshape(2, 2)
            slope[0, 0] -= weight[later] @ (1 - truth[later])
            slope[1, 1] -= weight[later] @ truth[later]
        gradient = np.concatenate([chains.rows.T @ (weight * (likely - truth)), slope.ravel()]) + penalty * flat
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        flat = flat - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        model = LineModel(flat[:-4], flat[-4:].reshape(2, 2))
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, documents: int = 4000, longest: int = 50_000) -> LineModel:
    """Fits the model to labelled documents: labels has doc_id and quality (1 good, 0 bad).

    The driver fits it to at most ``documents`` texts of at most ``longest``
    bytes, those with the lowest hash of their doc_id. Rows without a label or
    text are left out; without any row, all scores are 0.5.
    """
    chosen = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents).select("doc_id", "quality")
    text = F.col("text").cast("binary")
    rows = docs.where(F.octet_length(text) <= longest).select("doc_id", text.alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = rows.dropDuplicates(["doc_id"]).select("text", "quality").toPandas()
    if rows.empty:
        return LineModel(np.zeros(3 * FEATURES), np.zeros((2, 2)))
    return fit_line_model([bytes(t) for t in rows["text"]], rows["quality"].to_numpy() == 1)


def quality_score(model: LineModel, text: Column) -> Column:
    """The score of a text column, from 0 (bad) to 1; a null text is scored as an empty one."""

    @F.arrow_udf("double")
    def score(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            found = [model.scores(texts.slice(k, 500).to_pylist()) for k in range(0, len(texts), 500)]
            yield pa.array(np.concatenate(found) if found else [], pa.float64())

    return score(text.cast("binary"))
