"""Exact search for the highest inner products, with norm-sorted pruning.

Queries and candidates are packed into blocks, and every query block meets every
candidate block once. Within a block, candidates are processed by falling length:

- by the Cauchy-Schwarz inequality no inner product exceeds the product of the
  lengths, so once that is below a query's k-th best score, the query is done;
- vectors are rotated to the singular axes of a sample, which gathers most of their
  length in the first components. The product over those, plus the product of the
  lengths of the rest, bounds the score; pairs whose bound is too low are dropped.

Pairs that are left are scored in whole numbers. Every task starts with the k-th
best scores of the longest vectors, so that pruning works from the first row. All
bounds allow for rounding, hence results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worklens.llm.vectors import usable
from worklens.sources.tables import stored

CANDIDATE_BLOCK = 4096
QUERY_BLOCK = 1024
_CHUNK = 512


def _matrix(rows: list[list[int]], width: int) -> np.ndarray:
    return np.array([row + [0] * (width - len(row)) for row in rows], np.int64).reshape(len(rows), width)


def best_in_block(queries: np.ndarray, query_rows: np.ndarray, items: np.ndarray, item_rows: np.ndarray, item_ids: np.ndarray, k: int,
                  axes: np.ndarray, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to ``k`` best (query row, item row, score) per query; ``floor`` is a score each query is known to reach k times.
    A query does not meet the item with its own row number."""
    rotated_queries, rotated = queries @ axes, items @ axes
    query_length, length = np.linalg.norm(rotated_queries, axis=1), np.linalg.norm(rotated, axis=1)
    order = np.argsort(-length, kind="stable")
    cuts = sorted({max(axes.shape[1] // 2, 1), max(3 * axes.shape[1] // 4, 1), axes.shape[1]})
    least = floor.astype(np.float64)
    top = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    for at in range(0, len(order), _CHUNK):
        part = order[at:at + _CHUNK]
        slack = 1e-9 * (1 + query_length * length[part[0]])
        live = np.flatnonzero(query_length * length[part[0]] + slack >= least)
        if not len(live):
            break
        partial, begin = np.zeros((len(live), len(part))), 0
        for cut in cuts:
            partial += rotated_queries[live, begin:cut] @ rotated[part, begin:cut].T
            rest = np.outer(np.linalg.norm(rotated_queries[live, cut:], axis=1), np.linalg.norm(rotated[part, cut:], axis=1))
            able = partial + rest + slack[live, None] >= least[live, None]
            begin = cut
            if not able.any():
                break
        rows, columns = np.nonzero(able & (query_rows[live, None] != item_rows[part][None, :]))
        if not len(rows):
            continue
        asked, found = live[rows], part[columns]
        scores = np.concatenate([np.einsum("ij,ij->i", queries[asked[i:i + 65536]], items[found[i:i + 65536]])
                                 for i in range(0, len(asked), 65536)])
        asked, found, scores = (np.concatenate(pair) for pair in zip(top, (asked, found, scores)))
        ranked = np.lexsort((item_rows[found], item_ids[found], -scores, asked))
        asked, found, scores = asked[ranked], found[ranked], scores[ranked]
        place = np.arange(len(asked)) - np.searchsorted(asked, asked)
        kept = place < k
        top = asked[kept], found[kept], scores[kept]
        full = place == k - 1
        least[asked[full]] = np.maximum(least[asked[full]], scores[full])
    return top


def top_inner_products(items: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), the id column and ``score``: the ``k`` best rows for each query.

    Components become ``floor(scale * x)``, and the score is their inner product. The
    rows where ``is_query`` holds are the queries; candidates are all rows but the
    query's own. Equal scores rank by the smaller id. With fewer candidates, all are
    returned. Vectors that are null or hold a null, infinite or undefined component
    take no part, nor do rows without an id; shorter vectors, empty ones too, count as
    if filled up with zeros. Rows that share an id are vectors of their own: each has
    its ranking under that id, and they are candidates for each other.
    """
    spark = items.sparkSession
    vector = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    length = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    takes_part = (usable(F.col(vector_col)) | (F.size(vector_col) == 0)) & F.col(id_col).isNotNull()
    rows = stored(items.where(takes_part).select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                                                 vector.alias("v"), length.alias("length"), is_query.alias("asks")), "whole-vectors")
    total, asking, width = rows.agg(F.count(F.lit(1)), F.count_if("asks"), F.max(F.size("v"))).first()
    longest = rows.orderBy(F.desc("length"), "row").limit(_CHUNK * 4).select("row", "v").collect()
    seed_rows, seed = np.array([r.row for r in longest], np.int64), _matrix([r.v for r in longest], width or 1)
    axes = np.linalg.svd(seed.astype(np.float64), full_matrices=True)[2].T if len(seed) else np.eye(width or 1)
    shipped = spark.sparkContext.broadcast((seed_rows, seed, axes))

    def blocks(of: DataFrame, count: int, size: int, name: str) -> DataFrame:
        number = F.pmod(F.xxhash64("row"), F.lit(max(ceil(count / size), 1)))
        return of.groupBy(number.alias(name)).agg(F.collect_list(F.struct("row", "id", "v")).alias(f"{name}_rows"))

    asked = blocks(rows.where("asks"), asking, QUERY_BLOCK, "query")
    met = blocks(rows, total, CANDIDATE_BLOCK, "item").withColumn(
        "query", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(ceil(asking / QUERY_BLOCK), 1) - 1).cast("long"))))
    pairs = met.join(asked, "query").select("query_rows", "item_rows")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed_rows, seed, axes = shipped.value
        for batch in batches:
            for asked, candidates in zip(batch.column(0), batch.column(1)):
                (query_rows, query_ids, queries), (item_rows, item_ids, found) = (
                    (*np.array([(r["row"], r["id"]) for r in part], np.int64).T, _matrix([r["v"] for r in part], axes.shape[0]))
                    for part in (asked.as_py(), candidates.as_py()))
                reached = np.full(len(query_rows), -np.inf)
                known = np.where(query_rows[:, None] == seed_rows[None, :], -np.inf, queries.astype(np.float64) @ seed.T.astype(np.float64))
                if known.shape[1] >= k:
                    reached = np.partition(known, -k, axis=1)[:, -k]
                    reached -= 1e-9 * np.abs(np.where(np.isfinite(reached), reached, 0))
                a, b, scores = best_in_block(queries, query_rows, found, item_rows, item_ids, k, axes, reached)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (query_rows[a], query_ids[a], item_rows[b], item_ids[b], scores)],
                                                 ["query", "query_id", "row", "id", "score"])

    best = pairs.mapInArrow(search, "query long, query_id long, row long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id", "row"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
