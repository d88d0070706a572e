"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its subwords (three and four
successive bytes within a word, its ends marked), and a linear softmax turns the
average into probabilities. Subwords are hashed into a fixed number of rows, so
the model has the same size for any vocabulary. It is trained by stochastic
gradient descent on a bounded sample; part of the sample sets the temperature
that makes the probabilities match how often they are right.

Prediction needs no embedding any more: average and softmax layer are linear, so
the model ships as one row of class scores for each hashed subword.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.llm.samples import best_temperature, piece_of, sampled

UNKNOWN = "und"
SAMPLE_ROWS = 2000
SAMPLE_CHARS = 50_000
REJECT_BELOW = 0.6
ROWS = 1 << 14
DIMENSIONS = 16
_CHUNK = 1 << 20
_LETTER = regex.compile(r"\p{L}")
_NO_LETTER = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def subwords(text: str) -> Iterator[np.ndarray]:
    """Hashed subwords of a whole text, in portions."""
    data = np.frombuffer(b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(_NO_LETTER).split()) + b" ", np.uint8)
    for at in range(0, max(len(data) - 2, 1), _CHUNK):
        part = data[at:at + _CHUNK + 3].astype(np.uint32)
        inner = part != 32
        three = part[:-2] * 961 + part[1:-1] * 31 + part[2:]
        whole = min(_CHUNK, len(three))
        yield ((three * 2654435761)[:whole][inner[1:-1][:whole]] >> 18).astype(np.int32)
        if len(part) > 3:
            four = (three[:-1] * 131 + part[3:]) * 2246822519
            yield (four[:whole][(inner[1:-2] & inner[2:-1])[:whole]] >> 18).astype(np.int32)


@dataclass
class LanguageModel:
    """Class scores for each hashed subword; the temperature is already in them."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without a letter."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0
        total, count = np.zeros(len(self.languages)), 0
        for found in subwords(text):
            total += self.scores[found].sum(0, dtype=np.float64)
            count += len(found)
        z = total / max(count, 1) + self.bias
        p = np.exp(z - z.max())
        best = int(p.argmax())
        return self.languages[best], float(p[best] / p.sum())


def fit_languages(texts: list[str], labels: list[str], epochs: int = 30, seed: int = 5) -> LanguageModel:
    """Train on texts with their languages. Without texts the model predicts ``und``."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((ROWS, 0), np.float32), np.zeros(0))
    rng = np.random.default_rng(seed)
    counted = []
    for text in texts:
        ids, n = np.unique(np.concatenate(list(subwords(text))), return_counts=True)
        counted.append((ids, n / max(n.sum(), 1)))
    y = np.searchsorted(languages, labels)
    order = rng.permutation(len(texts))
    check, train = order[:len(order) // 5], order[len(order) // 5:]
    embedding = rng.normal(0, 0.1, (ROWS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)

    def batch(rows: np.ndarray) -> np.ndarray:
        x = np.zeros((len(rows), ROWS), np.float32)
        for i, row in enumerate(rows):
            x[i, counted[row][0]] = counted[row][1]
        return x

    for epoch in range(epochs):
        rate = 4.0 * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(train), max(len(train) // 32, 1)):
            x = batch(rows)
            hidden = x @ embedding
            z = hidden @ layer + bias
            p = np.exp(z - z.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(rows)), y[rows]] -= 1
            p /= max(len(rows), 1)
            back = x.T @ (p @ layer.T)
            layer -= rate * (hidden.T @ p)
            bias -= 0.1 * rate * p.sum(0)
            embedding -= 10 * rate * back
    scores = embedding @ layer
    logits = np.concatenate([batch(part) @ scores for part in np.array_split(check, len(check) // 64 + 1)]) + bias
    temperature = best_temperature(logits, y[check])
    return LanguageModel(languages, scores / temperature, bias / temperature)


def train_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                         size: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit a model on about ``size`` rows of ``labelled`` that have a text and a language.

    Of a text over ``SAMPLE_CHARS`` characters a piece of that length takes part, from a
    place that its id decides.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    rows = sampled(usable, id_col, size).select(piece_of(F.col(text_col), F.col(id_col), SAMPLE_CHARS), lang_col).toArrow()
    return fit_languages(rows.column(0).to_pylist(), rows.column(1).to_pylist())


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                       reject_below: float = REJECT_BELOW) -> DataFrame:
    """Per row of ``docs``: the id, ``lang_pred``, ``score`` and ``rejected``.

    ``score`` is the calibrated probability of the predicted language. A row is
    ``rejected`` if the score is under ``reject_below``: the text is probably in
    none of the learned languages. Texts that are null or have no letter get
    ``und``, score 0 and are rejected. Whole texts are read, in bounded memory.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shipped.value.predict(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    predicted = docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, lang_pred string, score double")
    return predicted.withColumnRenamed("id", id_col).withColumn("rejected", F.col("score") < reject_below)
