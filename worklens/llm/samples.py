"""Folds and bounded samples of labelled texts, shared by the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: Column, folds: int) -> Column:
    """A number from 0 to ``folds - 1`` that depends on the key's text only; null for a null key."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def sampled(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows of ``rows``, or all if there are fewer, chosen by a hash of ``key``. The choice is the same in every run."""
    share = size / max(rows.count(), 1)
    return rows if share >= 1 else rows.where(F.pmod(F.xxhash64(F.lit(11), F.col(key)), F.lit(1 << 30)) < int(share * (1 << 30)))


def piece_of(text: Column, key: Column, size: int) -> Column:
    """The text, or ``size`` characters of a longer one, from a place that ``key`` decides."""
    start = F.pmod(F.xxhash64(F.lit(12), key), F.greatest(F.length(text) - size, F.lit(0)) + 1).cast("int") + 1
    return F.when(F.length(text) > size, F.substring(text, start, F.lit(size))).otherwise(text)


def held_out(key: Column, folds: int, left_out: int) -> Column:
    """If a row is kept from training: its fold is ``left_out``, or it has no key."""
    return F.coalesce(fold(key, folds) == left_out, F.lit(True))


def best_temperature(logits, labels) -> float:
    """The divisor of ``logits`` (rows by classes) that gives ``labels`` the highest likelihood."""
    import numpy as np

    def loss(t: float) -> float:
        z = logits / t
        z = z - z.max(1, keepdims=True)
        return float((np.log(np.exp(z).sum(1)) - z[np.arange(len(z)), labels]).mean())

    return min(np.geomspace(0.05, 20, 80).tolist(), key=loss) if len(labels) else 1.0
