"""Row keys and word counts shared by the text operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def content_key(*columns: Column) -> Column:
    """A 128-bit key of the columns' values. Rows with equal values, nulls
    included, get the same key; equality joins on it are null-safe."""
    return F.struct(F.xxhash64(F.lit(1), *columns).alias("a"), F.xxhash64(F.lit(2), *columns).alias("b"))


def distinct_parts(data: bytes, mark: bytes) -> tuple[np.ndarray, list[bytes]]:
    """The numbers of all parts of ``data`` between marks, and the distinct parts in the order in which they first occur."""
    parts = pc.split_pattern(pa.array([data], pa.large_binary()), mark).flatten().dictionary_encode()
    _, offsets, values = parts.dictionary.buffers()
    held = values.to_pybytes() if values else b""
    ends = np.frombuffer(offsets, np.int64, len(parts.dictionary) + 1).tolist()
    return parts.indices.to_numpy(), [held[a:b] for a, b in zip(ends, ends[1:])]
