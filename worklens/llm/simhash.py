"""SimHash near-duplicates by the generalised pigeonhole principle.

Two texts are linked when their 64-bit fingerprints differ in at most
``max_distance`` bits. To find such pairs without comparing all fingerprints,
the bits are split into parts and each part gets a threshold of its own. If the
thresholds plus one sum to ``max_distance + 1``, any linked pair agrees within the
threshold in at least one part, so no link is lost:

1. bits that are set together go into one part, which keeps the parts
   independent of each other;
2. for two, three and more parts, all fingerprints are counted by their values
   in each part. The counts tell how many candidates a threshold would bring,
   and dynamic programming gives each part its threshold at the least total;
3. fingerprints probe each part with all values within its threshold, and
   candidates are verified on all 64 bits inside the join.

Equal texts have equal fingerprints, so the search runs on distinct fingerprints
only: a group of copies, however large, is one row there. Links are merged into
groups by connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, inf

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.operators.graph import connected_components
from worklens.sources.tables import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BITS = 64
_SEED = 42
_CHUNK = 1 << 18


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as an unsigned number; 0 if it has no words.

    Letters A to Z are lower-cased, words are split at ASCII white space, repeated
    shingles count each time, and a text with fewer words is one shingle. A bit is
    set if it is set in more than half of the shingles' XXH64 values.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words, len(found))
    begins, stops = starts[:len(found) - width + 1], ends[width - 1:]
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(begins), _CHUNK):
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], _SEED) for a, b in
                              zip(begins[at:at + _CHUNK].tolist(), stops[at:at + _CHUNK].tolist())), np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(begins), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      words: int = SHINGLE_WORDS) -> DataFrame:
    """The id column and ``fingerprint`` (the 64 bits as a signed long), a row for each row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), words) for text in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, fingerprint long").withColumnRenamed("id", id_col)


def _bits_together(prints: DataFrame) -> np.ndarray:
    """How often each two bits are set together in ``prints``, as a 64 x 64 table of counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            total += bits.T.astype(np.float32) @ bits.astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(total.ravel().astype(np.int64))],
                                         ["cell", "n"])

    counts = prints.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    table = np.zeros(BITS * BITS)
    for cell, n in counts:
        table[cell] = n
    return table.reshape(BITS, BITS)


def correlated_parts(together: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """The bits dealt into ``parts`` groups of nearly equal size, correlated bits together."""
    share = np.diag(together) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    linked = np.abs(together / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = list(range(BITS)), []
    for left in range(parts, 0, -1):
        group = [max(free, key=lambda bit: linked[bit, free].sum())]
        free.remove(group[0])
        while len(group) < -(-(len(free) + len(group)) // left):
            group.append(max(free, key=lambda bit: linked[bit, group].sum()))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allot_thresholds(costs: list[list[float]], units: int) -> tuple[float, list[int]]:
    """The least total cost, and each part's threshold, such that thresholds plus one sum to ``units``.

    ``costs[part][k]`` is the cost of threshold ``k - 1``; -1 leaves the part out.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        reached: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for k in range(units - used + 1):
                option = (cost + part[k], [*chosen, k - 1])
                reached[used + k] = min(reached.get(used + k, (inf, [])), option)
        best = reached
    return best[units]


def _mask(bits: list[int]) -> int:
    value = sum(1 << bit for bit in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def plan_parts(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> list[tuple[list[int], int]]:
    """Groups of bits with their thresholds, at the least estimated number of probes and candidates."""
    total = prints.count()
    together = _bits_together(prints)
    share = np.diag(together) / max(total, 1)
    differ = 2 * share * (1 - share)
    layouts = [correlated_parts(together, total, parts) for parts in range(1, max_distance + 2)]
    masks = [F.struct(F.lit(i).alias("layout"), F.lit(j).alias("part"), F.col("fingerprint").bitwiseAND(_mask(bits)).alias("value"))
             for i, groups in enumerate(layouts) for j, bits in enumerate(groups)]
    equal = (prints.select(F.explode(F.array(*masks)).alias("m")).groupBy("m").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("m.layout", "m.part").agg(F.sum(F.col("n").cast("double") * (F.col("n") - 1)).alias("pairs")).collect())
    pairs = {(layout, part): count for layout, part, count in equal}
    plans = []
    for i, groups in enumerate(layouts):
        costs = []
        for j, bits in enumerate(groups):
            chance = np.zeros(max_distance + 1)  # of 0, 1, ... differing bits in this part
            chance[0] = 1
            for bit in bits:
                chance[1:] = chance[1:] * (1 - differ[bit]) + chance[:-1] * differ[bit]
                chance[0] *= 1 - differ[bit]
            met = max(pairs.get((i, j), 0.0), total * (total - 1) * chance[0]) / max(chance[0], 1e-300)
            costs.append([0.0] + [total * sum(comb(len(bits), d) for d in range(k + 1)) + met * chance[:k + 1].sum()
                                  for k in range(max_distance + 1)])
        cost, thresholds = allot_thresholds(costs, max_distance + 1)
        plans.append((cost, [(bits, k) for bits, k in zip(groups, thresholds) if k >= 0]))
    return min(plans, key=lambda plan: plan[0])[1]


def _flips(bits: list[int], most: int) -> list[int]:
    """Every way to change at most ``most`` of the bits."""
    found = {0}
    for _ in range(most):
        found |= {f ^ (1 << bit) for f in found for bit in bits}
    return sorted(f - (1 << BITS) if f >> (BITS - 1) else f for f in found)


def close_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (``low``, ``high``) of distinct ``fingerprint`` values that differ in at most ``max_distance`` bits."""
    parts = plan_parts(prints, max_distance)
    value = [F.col("fingerprint").bitwiseAND(_mask(bits)) for bits, _ in parts]

    def probed(part: int) -> Column:
        bits, most = parts[part]
        return F.transform(F.array(*map(F.lit, _flips(bits, most))), lambda flip: F.struct(
            F.lit(part).alias("part"), value[part].bitwiseXOR(flip).alias("value")))

    index = prints.select(F.col("fingerprint").alias("high"), F.posexplode(F.array(*value)).alias("part", "value"))
    asked = prints.select(F.col("fingerprint").alias("low"), F.explode(F.concat(*map(probed, range(len(parts))))).alias("p")).select("low", "p.*")
    near = F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= max_distance
    return asked.join(index, ["part", "value"]).where((F.col("low") < F.col("high")) & near).select("low", "high")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                   max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per row of ``docs``: the id, its ``fingerprint`` (signed long) and ``component_id``.

    ``component_id`` is the smallest id that links of at most ``max_distance``
    differing bits lead to, directly or over other documents, the row's own id
    included. Null and blank texts have fingerprint 0 and are linked like any
    other. Rows without an id belong to a group but never name it. An empty table
    gives an empty table.
    """
    marked = stored(with_fingerprints(docs, id_col, text_col, words), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "distinct-fingerprints")
    links = close_fingerprints(distinct.select("fingerprint"), max_distance)
    groups = connected_components(links, "low", "high").withColumnRenamed("vertex", "fingerprint")
    rooted = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = rooted.select("fingerprint", "component").join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                     max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` that have the smallest id of their group, with all columns.

    Of rows that share that id one stays. Rows without an id can't be told apart:
    one of them stays if some group has no id at all, else none.
    """
    groups = simhash_groups(docs, id_col, text_col, words, max_distance)
    named = stored(groups.groupBy(F.col(id_col).alias("known_id")).agg(
        F.count_if(F.col(id_col).eqNullSafe(F.col("component_id"))).alias("n")).where("n <> 1"), "copies")
    # Copies are fewer than the documents that stay, so their ids are the smaller side to send.
    kept = docs.join(named.where("n = 0"), docs[id_col].eqNullSafe(named["known_id"]), "left_anti")
    return kept if named.where("n > 1").isEmpty() else kept.dropDuplicates([id_col])
