"""Quality classifier on random-indexing word vectors.

Random indexing gives every word a fixed random vector and describes a word by
the sum of the random vectors around it. That is done here for words and for
their shapes (``The!!`` has the shape ``Aa!!``; a word that repeats the one before
it has a shape of its own), so words never seen in training still say how a text
is written. A document is the average of its word and shape vectors. A network of
two layers, written in numpy, scores it, and a temperature set on rows left out of
the training makes the score a probability.

Words and shapes are hashed into tables of fixed size, which bounds the model.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.llm.samples import best_temperature, piece_of, sampled

SAMPLE_ROWS = 3000
SAMPLE_CHARS = 50_000
ACCEPT_FROM = 0.3
WORD_ROWS, SHAPE_ROWS = 1 << 14, 1 << 11
DIMENSIONS = 32
_KNOWN_WORDS = 150_000
_REPEATED = SHAPE_ROWS - 1


def _letter_class(c: str) -> str:
    return "A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c


def _shape(word: str) -> str:
    """Runs of capitals, other letters and digits become one sign each; up to three equal other signs stay."""
    runs = ((c, sum(1 for _ in run)) for c, run in groupby(map(_letter_class, word)))
    return "".join(c if c in "Aa0" else c * min(n, 3) for c, n in runs)


class _Places(dict):
    """The table rows of a word: its own times ``SHAPE_ROWS`` plus that of its shape."""

    def __missing__(self, word: str) -> int:
        if len(self) > _KNOWN_WORDS:
            self.clear()
        own = zlib.crc32(word.lower().encode("utf-8", "replace")) % WORD_ROWS
        place = self[word] = own * SHAPE_ROWS + zlib.crc32(_shape(word).encode("utf-8", "replace")) % (SHAPE_ROWS - 1)
        return place


@dataclass
class QualityModel:
    """Word and shape vectors, and the network on their averages."""

    words: np.ndarray
    shapes: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    first: tuple[np.ndarray, np.ndarray]
    second: tuple[np.ndarray, float]

    def pooled(self, text: str | None, places: _Places) -> np.ndarray:
        """Average word vector, then average shape vector; zeros for a text without words."""
        found = (text or "").split()
        if not found:
            return np.zeros(2 * DIMENSIONS, np.float32)
        counts = Counter(found)
        rows = np.fromiter(map(places.__getitem__, counts), np.int64, len(counts))
        share = np.fromiter(counts.values(), np.float32, len(counts)) / len(found)
        repeats = sum(map(str.__eq__, found, found[1:])) / len(found)
        shapes = np.bincount(rows % SHAPE_ROWS, share, SHAPE_ROWS).astype(np.float32)
        shapes[_REPEATED] += repeats
        used = np.flatnonzero(shapes)
        return np.concatenate((share @ self.words[rows // SHAPE_ROWS], shapes[used] @ self.shapes[used]))

    def score(self, pooled: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of averages."""
        hidden = np.tanh((pooled - self.mean) / self.spread @ self.first[0] + self.first[1])
        return 1 / (1 + np.exp(-np.clip(hidden @ self.second[0] + self.second[1], -30, 30)))


def _indexed(sequences: list[np.ndarray], rows: int, rng: np.random.Generator) -> np.ndarray:
    """Random-indexing vectors: each row's own random vector plus those within two places of it, at length 1."""
    index = rng.choice(np.array([-1, 0, 1], np.float32), (rows, DIMENSIONS), p=[0.15, 0.7, 0.15])
    vectors = 4 * index
    if sequences:
        joined = np.concatenate([np.append(s, [-1, -1]) for s in sequences])
        for step in (1, 2):
            left, right = joined[:-step], joined[step:]
            both = (left >= 0) & (right >= 0)
            for own, other in ((left[both], right[both]), (right[both], left[both])):
                for d in range(DIMENSIONS):
                    vectors[:, d] += np.bincount(own, index[other, d], rows)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)).astype(np.float32)


def fit_quality(texts: list[str], labels: list[int], epochs: int = 120, hidden: int = 24, seed: int = 3) -> QualityModel:
    """Train on texts with labels 1 (good) and 0. With no texts every score is 0.5."""
    rng = np.random.default_rng(seed)
    places = _Places()
    sequences = []
    for text in texts:
        found = text.split()
        rows = np.fromiter(map(places.__getitem__, found), np.int64, len(found))
        shapes = rows % SHAPE_ROWS
        shapes[1:][[a == b for a, b in zip(found, found[1:])]] = _REPEATED
        sequences.append((rows // SHAPE_ROWS, shapes))
    model = QualityModel(_indexed([s[0] for s in sequences], WORD_ROWS, rng), _indexed([s[1] for s in sequences], SHAPE_ROWS, rng),
                         np.zeros(2 * DIMENSIONS), np.ones(2 * DIMENSIONS), (np.zeros((2 * DIMENSIONS, hidden)), np.zeros(hidden)),
                         (np.zeros(hidden), 0.0))
    if not texts:
        return model
    x, y = np.stack([model.pooled(text, places) for text in texts]).astype(np.float64), np.array(labels, float)
    order = rng.permutation(len(y))
    check, train = order[:len(order) // 5], order[len(order) // 5:]
    model.mean, model.spread = x[train].mean(0), x[train].std(0) + 1e-4
    params = [rng.normal(0, (2 * DIMENSIONS) ** -0.5, (2 * DIMENSIONS, hidden)), np.zeros(hidden), rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    z, step = (x - model.mean) / model.spread, 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(train), max(len(train) // 64, 1)):
            step += 1
            h = np.tanh(z[rows] @ params[0] + params[1])
            error = (1 / (1 + np.exp(-np.clip(h @ params[2] + params[3], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, params[2]) * (1 - h * h)
            slopes = [z[rows].T @ back + 1e-3 * params[0], back.sum(0), h.T @ error + 1e-3 * params[2], np.array([error.sum()])]
            for p, g, (m, v) in zip(params, slopes, moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    model.first, model.second = (params[0], params[1]), (params[2], float(params[3][0]))
    odds = np.tanh(z[check] @ params[0] + params[1]) @ params[2] + params[3]
    temperature = max(best_temperature(np.stack((0 * odds, odds), 1), y[check].astype(int)), 0.5)
    model.second = (params[2] / temperature, float(params[3][0]) / temperature)
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", size: int = SAMPLE_ROWS) -> QualityModel:
    """Fit a model on about ``size`` rows of ``labels`` and their texts in ``docs``.

    Labels other than 0 and 1 are left out. Of a text over ``SAMPLE_CHARS`` characters
    a piece of that length takes part, from a place that its id decides.
    """
    chosen = sampled(labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("label")), id_col, size)
    rows = docs.select(id_col, F.coalesce(piece_of(F.col(text_col), F.col(id_col), SAMPLE_CHARS), F.lit("")).alias("sample_text")).join(
        chosen, id_col).select(id_col, "sample_text", "label").toArrow().sort_by([(id_col, "ascending")])
    return fit_quality(rows.column(1).to_pylist(), rows.column(2).to_pylist())


def _score(docs: DataFrame, model: QualityModel, text_col: str) -> Column:
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        places = _Places()
        for part in texts:
            pooled = np.stack([shipped.value.pooled(text, places) for text in part]) if len(part) else np.zeros((0, 2 * DIMENSIONS))
            yield pd.Series(shipped.value.score(pooled))

    return score(F.col(text_col))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", accept_from: float = ACCEPT_FROM) -> DataFrame:
    """All rows and columns of ``docs`` with ``score`` (0 to 1, higher is better) and
    ``predicted``: 1 if the score is ``accept_from`` or more.

    Null and empty texts are scored like a text without words. Earlier columns
    named ``score`` or ``predicted`` are replaced.
    """
    return docs.withColumn("score", _score(docs, model, text_col)).withColumn("predicted", (F.col("score") >= accept_from).cast("int"))


def keep_accepted(docs: DataFrame, model: QualityModel, text_col: str = "text", accept_from: float = ACCEPT_FROM) -> DataFrame:
    """The rows of ``docs`` with a score of ``accept_from`` or more, with their own columns only."""
    return docs.where(_score(docs, model, text_col) >= accept_from)
