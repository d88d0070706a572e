"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

1. Iterative quantisation learns rotations of the principal axes under which the
   signs of a vector's components make a balanced binary code. It is fitted on a
   bounded sample; every vector is encoded.
2. The code is cut into substrings, each of which is the key of one hash table.
   Similar vectors agree in most bits, so they share some substring. Substrings get
   longer as the corpus grows, which keeps the tables' groups small, and the number
   of tables follows from the recall wanted at the threshold and from how closely
   the vectors lie around their mean.
3. Vectors that share a table's key are compared with their original components in
   double precision.

Equal vectors are one row with a count during the search. A group of vectors that
all resemble each other is compared in square blocks, and a block returns one row
per vector (the number of its links and the group it belongs to there), so pairs
are counted but never written out. A pair that meets in several tables counts in
the first.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from math import ceil, exp, log2, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.llm.rows import content_key
from worklens.llm.vectors import usable
from worklens.operators.graph import connected_components
from worklens.sources.tables import stored

THRESHOLD = 0.95
RECALL = 0.97
SAMPLE_ROWS = 4000
BLOCK_ROWS = 1500
MOST_TABLES = 4096


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, also where squares would overflow."""
    scaled = vectors.astype(np.float64)
    scaled = scaled / np.abs(scaled).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_rotations(sample: np.ndarray, count: int, steps: int = 30, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The sample's mean, and ``count`` projections side by side whose signs are balanced codes.

    Each starts from another random rotation of the principal axes, then alternates
    between the nearest binary codes and the rotation that fits them best.
    """
    rng = np.random.default_rng(seed)
    mean = sample.mean(0)
    centred = sample - mean
    axes = np.linalg.eigh(centred.T @ centred)[1]
    data, found = centred @ axes, []
    for _ in range(count):
        rotation = np.linalg.qr(rng.normal(size=(data.shape[1],) * 2))[0]
        for _ in range(steps):
            left, _, right = np.linalg.svd(data.T @ np.where(data @ rotation >= 0, 1.0, -1.0))
            rotation = left @ right
        found.append(axes @ rotation)
    return mean, np.concatenate(found, 1)


def table_sizes(vectors: int, lengths: np.ndarray, threshold: float, recall: float) -> tuple[int, int]:
    """Bits of a table's key and number of tables, so that similar vectors meet with chance ``recall`` at least cost.

    ``lengths`` are those of sampled unit vectors after the mean is subtracted. The
    shorter they are, the wider is the angle that a pair at the threshold then
    encloses, and the fewer signs it shares. Where that takes too many tables, keys
    get shorter; a key of no bits compares all vectors.
    """
    chord = sqrt(2 * (1 - threshold))
    typical = np.maximum(np.quantile(lengths, np.linspace(0, 1, 201)), 1e-9)
    agree = 1 - 2 * np.arcsin(np.minimum(chord / (2 * typical), 1)) / pi
    choices = []
    for bits in range(min(max(6, ceil(log2(max(vectors, 2))) + 3), 60) + 1):
        apart = 1 - agree ** bits
        tables = 1 + bisect_left(range(1, MOST_TABLES + 1), recall, key=lambda count: 1 - np.mean(apart ** count))
        if tables <= MOST_TABLES:
            # In units of one table entry: sending a vector and its keys to each block of its group, and comparing it there.
            others = vectors / 2 ** bits
            sent = (1 - exp(-others)) * max(1, others / BLOCK_ROWS) * (3 + tables / 25)
            choices.append((tables * (1 + sent + others / 50), bits, tables))
    return min(choices)[1:]


def _matrix(blobs: list[bytes], kind: str, width: int | None = None) -> np.ndarray:
    rows = [np.frombuffer(blob, kind) for blob in blobs]
    width = width or max(map(len, rows))
    return np.stack([np.pad(row[:width], (0, width - len(row[:width]))) for row in rows])


def linked_in_block(rows: list[dict], table: int, kind: str, threshold: float) -> list[tuple[int, int, int]]:
    """For each vector of a block with links: its id, how many vectors it links with, and the smallest id it reaches here."""
    sides = np.array([row["side"] for row in rows])
    unit = unit_rows(_matrix([row["vector"] for row in rows], kind))
    near = unit @ unit.T >= threshold
    np.fill_diagonal(near, False)
    if sides.any() and not sides.all():
        near &= sides[:, None] != sides[None, :]
    if not near.any():
        return []
    linked = np.flatnonzero(near.any(1))
    rows, near = [rows[i] for i in linked], near[np.ix_(linked, linked)]
    keys = np.array([row["keys"] for row in rows], np.int64)
    for earlier in range(table):
        near &= keys[:, None, earlier] != keys[None, :, earlier]
    ids, copies = np.array([row["id"] for row in rows]), np.array([row["copies"] for row in rows])
    order = np.argsort(ids, kind="stable")
    reach = np.empty(len(ids), np.int64)
    reach[order] = np.arange(len(ids))
    while True:
        lower = np.minimum(reach, np.where(near, reach[None, :], len(ids)).min(1))
        if (lower == reach).all():
            break
        reach = lower
    counts = near @ copies
    return [(int(ids[i]), int(counts[i]), int(ids[order[reach[i]]])) for i in np.flatnonzero(near.any(1))]


def near_duplicate_vectors(items: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = THRESHOLD,
                           recall: float = RECALL) -> DataFrame:
    """One row per row of ``items``: the id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their cosine is ``threshold`` or more. ``n_links`` counts
    the other vectors a vector is linked with, ``component_id`` is the smallest id that
    links lead to (its own included), and ``kept`` marks the rows that bear it. No pair
    below the threshold is ever linked; of pairs exactly at the threshold a share of
    about ``recall`` is found, and nearly all of closer ones.

    Vectors that are null, empty, all zeros, or hold a null, infinite or undefined
    component are linked with nothing; neither are vectors of different lengths. Ids
    are whole numbers; rows that repeat an id are vectors of their own.
    """
    spark = items.sparkSession
    wide = "double" in items.schema[vector_col].dataType.simpleString()
    kind = "<f8" if wide else "<f4"
    vector = F.col(vector_col)
    takes_part = usable(vector) & F.exists(vector, lambda x: x != 0) & F.col(id_col).isNotNull()
    keyed = items.select(F.col(id_col).cast("long").alias("id"), F.when(takes_part, content_key(vector)).alias("same"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blobs = [np.asarray(v, kind).tobytes() for v in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(blobs, pa.binary()), *batch.columns[2:]], ["least", "vector", "copies", "same"])

    alike = items.where(takes_part).groupBy(content_key(vector).alias("same")).agg(
        F.min(id_col).cast("long").alias("least"), F.first(vector).alias("v"), F.count(F.lit(1)).alias("copies"))
    # Equal vectors are compared once, under a number of their own, because ids may repeat.
    classes = stored(alike.select("least", "v", "copies", "same").mapInArrow(
        packed, "least long, vector binary, copies long, same struct<a: long, b: long>").withColumn("id", F.monotonically_increasing_id()), "vectors")
    total = classes.count()
    sample = [row.vector for row in classes.orderBy(F.xxhash64("vector")).limit(SAMPLE_ROWS).select("vector").collect()]
    width = (classes.agg(F.max(F.octet_length("vector"))).first()[0] or 8) // np.dtype(kind).itemsize
    data = unit_rows(_matrix(sample, kind, width)) if sample else np.zeros((1, width))
    bits, tables = table_sizes(total, np.linalg.norm(data - data.mean(0), axis=1), threshold, recall)
    mean, projections = fit_rotations(data, max(ceil(bits * tables / width), 1))
    shipped = spark.sparkContext.broadcast((mean, projections[:, :bits * tables]))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, axes = shipped.value
        weights = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                signs = (unit_rows(_matrix(batch.column(1).to_pylist(), kind, width)) - centre) @ axes >= 0
                keys = signs.reshape(len(signs), tables, bits) @ weights
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(keys), pa.list_(pa.int64()))], ["id", "vector", "copies", "keys"])

    coded = stored(classes.select("id", "vector", "copies").mapInArrow(encoded, "id long, vector binary, copies long, keys array<long>"), "vector-codes")
    places = coded.select("id", F.xxhash64("vector").alias("mark"), F.octet_length("vector").alias("length"), F.posexplode("keys").alias("table", "key"))
    shared = places.groupBy("length", "table", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("mark", "table"), blocks).cast("int")
    met = places.join(shared, ["length", "table", "key"]).select(
        "id", "mark", "length", "table", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    member = F.struct("id", "vector", "copies", "keys", (F.col("own") > F.col("other")).cast("int").alias("side"))
    groups = (met.join(coded.withColumn("mark", F.xxhash64("vector")), ["id", "mark"])
              .groupBy("length", "table", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
              .agg(F.collect_list(member).alias("rows")).select("table", "rows"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [link for table, rows in zip(batch.column(0), batch.column(1))
                     for link in linked_in_block(rows.as_py(), table.as_py(), kind, threshold)]
            columns = list(zip(*found)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "links", "reached"])

    links = stored(groups.mapInArrow(compared, "id long, links long, reached long"), "vector-links")
    components = connected_components(links, "id", "reached").select(F.col("vertex").alias("id"), "component")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    joined = classes.join(counts, "id", "left").join(components, "id", "left").select(
        "same", "least", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    named = joined.join(joined.groupBy("component").agg(F.min("least").alias("component_id")), "component").select("same", "n_links", "component_id")
    return keyed.join(named, "same", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("component_id", "id").eqNullSafe(F.col("id")).alias("kept"))
