"""Phrases whose words stand together more often than their parts suggest.

Phrases are counted length by length, with one pass over the texts for each. A task
numbers the words of a portion of text by falling frequency and counts pairs of
neighbouring numbers by direct addressing: the table of all pairs is cut into square
tiles, a well filled tile is counted in a dense array, and the pairs of all other tiles
are sorted. Pairs that are frequent in the whole corpus become symbols themselves,
numbered by frequency again, and the next length counts pairs of these: two neighbouring
phrases of n words that overlap make one of n + 1.

A phrase can only be frequent if both of its shorter halves are. Tasks learn which ones
are from a bitmap of hashes, whose size is fixed however large the corpus is. A hash that
two phrases share lets a rare one through, which the exact counts remove afterwards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from worklens.llm.rows import distinct_parts
from worklens.sources.tables import stored

LEAST_COUNT = 30
LONGEST = 4
ABSORBED_PERCENT = 80
SCORE_UNIT = 2_000_000
TOP = 2000
UNKNOWN = "und"

PORTION_BYTES = 2 << 20
TILE_BITS = 9
HEAD_TILES = 64
SLOT_BITS = 26
_BUCKET_BITS = 32768  # of one row of Spark's bitmap functions
_BREAK = b"\n"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + _BREAK * 9 + b" ")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def count_pairs(left: np.ndarray, right: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys ``left * size + right`` in ascending order, and how often each occurs.

    All values are below ``size``, the most frequent ones first, so well filled tiles are among the first ``HEAD_TILES`` both ways.
    """
    side = 1 << TILE_BITS
    across = (size >> TILE_BITS) + 1
    tile = (left >> TILE_BITS) * across + (right >> TILE_BITS)
    filled = np.bincount(tile[np.maximum(left, right) < HEAD_TILES * side])
    rest = np.ones(len(tile), bool)
    keys, counts = [], []
    for dense in np.flatnonzero(filled >= side * side // 8).tolist():
        own = tile == dense
        rest &= ~own
        cells = np.bincount(((left[own] & (side - 1)) << TILE_BITS) | (right[own] & (side - 1)))
        used = np.flatnonzero(cells)
        rows, columns = used >> TILE_BITS, used & (side - 1)
        keys.append((rows + (dense // across << TILE_BITS)) * size + columns + (dense % across << TILE_BITS))
        counts.append(cells[used])
    sparse, numbers = np.unique(left[rest] * size + right[rest], return_counts=True)
    if not keys:
        return sparse, numbers
    key, count = np.concatenate([*keys, sparse]), np.concatenate([*counts, numbers])
    order = np.argsort(key, kind="stable")
    return key[order], count[order]


class _Symbols:
    """Phrases of one length found in a portion: their texts, last words and hashes, by number."""

    def __init__(self, texts: list[bytes], last: np.ndarray, hashes: np.ndarray):
        self.texts, self.last, self.hashes = texts, last, hashes


def _slots(hashes: np.ndarray) -> np.ndarray:
    """The place of each hash in the bitmap, from 1."""
    return ((hashes * _ODD) >> np.uint64(64 - SLOT_BITS)).astype(np.int64) + 1


def _frequent(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    at = _slots(hashes) - 1
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def _by_frequency(kept: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places that are ``kept``, most frequent first."""
    places = np.flatnonzero(kept)
    return places[np.argsort(-counts[places], kind="stable")]


def phrase_counts(data: bytes, group: bytes, length: int, bitmaps: list[np.ndarray]) -> tuple[Callable[[slice], list[bytes]], np.ndarray, np.ndarray, int]:
    """Phrases of ``length`` words in ``data`` with their counts and places in the bitmap, and the number of all words.

    Phrases are written out on demand, some at a time, since most of them occur just once or twice in a portion.
    ``bitmaps`` holds, for each shorter length, which phrases are frequent in the corpus; phrases with rarer parts are left out.
    """
    # The first two parts give line breaks and empty parts the numbers 0 and 1.
    ids, words = distinct_parts(b"\n  " + data.translate(_PLAIN).replace(_BREAK, b" \n "), b" ")
    ids = ids[ids != 1].astype(np.int64)
    counts = np.bincount(ids, minlength=len(words))
    counts[:2] = 0
    with np.errstate(over="ignore"):
        seed = np.uint64(crc32(group) + 1) * _ODD
        own = np.fromiter(map(crc32, words), np.uint64, len(words))
        hashes = (own + seed) * _ODD
        if length == 1:
            return words[2:].__getitem__, counts[2:], _slots(hashes[2:]), int(counts.sum())

        def renumber(order: np.ndarray, size: int) -> np.ndarray:
            new = np.full(size, -1, np.int64)
            new[order] = np.arange(len(order))
            return new

        order = _by_frequency((counts > 0) & _frequent(hashes, bitmaps[0]), counts)
        ids = renumber(order, len(words))[ids]
        symbols = _Symbols([words[i] for i in order.tolist()], order, hashes[order])
        for step in range(2, length + 1):
            size = len(symbols.texts)
            places = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
            left, right = ids[places], ids[places + 1]
            keys, counts = count_pairs(left, right, size)
            first, last = keys // max(size, 1), symbols.last[keys % max(size, 1)]
            hashes = (symbols.hashes[first] ^ own[last]) * _ODD + own[last]
            if step == length:
                return (lambda part: [b"%b %b" % (symbols.texts[a], words[b]) for a, b in zip(first[part].tolist(), last[part].tolist())],
                        counts, _slots(hashes), 0)
            order = _by_frequency(_frequent(hashes, bitmaps[step - 1]), counts)
            ids = np.full(len(ids), -1, np.int64)
            ids[places] = renumber(order, len(keys))[np.searchsorted(keys, left * size + right)]
            symbols = _Symbols([b"%b %b" % (symbols.texts[a], words[b]) for a, b in zip(first[order].tolist(), last[order].tolist())],
                               last[order], hashes[order])
    raise ValueError("length must be 1 or more")


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, bytes]]:
    """(group, texts joined by line feeds), each of about ``PORTION_BYTES`` at most unless one text is longer."""
    held: defaultdict[bytes, list[bytes]] = defaultdict(list)
    size = 0
    for batch in batches:
        for group, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            held[group].append(text)
            size += len(text)
            if size > PORTION_BYTES:
                yield from ((name, _BREAK.join(texts)) for name, texts in held.items())
                held.clear()
                size = 0
    yield from ((name, _BREAK.join(texts)) for name, texts in held.items())


def _counted(texts: DataFrame, length: int, least: int, bitmaps: list) -> DataFrame:
    """Per group, the phrases of ``length`` words that occur ``least`` times or more; for one word also the number of all words, under a null phrase."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maps = [np.frombuffer(shared.value, np.uint8) for shared in bitmaps]
        for group, data in _portions(batches):
            written, counts, slots, words = phrase_counts(data, group, length, maps)
            if words:
                yield pa.RecordBatch.from_arrays([pa.array([group]), pa.array([None], pa.binary()), pa.array([0], pa.int64()),
                                                  pa.array([words], pa.int64())], ["grp", "phrase", "slot", "n"])
            for at in range(0, len(counts), 20_000):
                part = slice(at, at + 20_000)
                some = written(part)
                yield pa.RecordBatch.from_arrays([pa.array([group] * len(some), pa.binary()), pa.array(some, pa.binary()), pa.array(slots[part]),
                                                  pa.array(counts[part].astype(np.int64))], ["grp", "phrase", "slot", "n"])

    found = texts.mapInArrow(run, "grp binary, phrase binary, slot long, n long")
    return found.groupBy(F.col("grp").cast("string").alias("grp"), F.col("phrase").cast("string").alias("phrase")).agg(
        F.sum("n").alias("n"), F.min("slot").alias("slot")).where((F.col("n") >= least) | F.col("phrase").isNull())


def _bitmap(phrases: DataFrame) -> bytes:
    """A bit for each frequent phrase, at its hash: 8 MB whatever the number of phrases."""
    rows = phrases.where("phrase IS NOT NULL").groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bitmap, width = bytearray(1 << (SLOT_BITS - 3)), _BUCKET_BITS // 8
    for bucket, bits in rows.toLocalIterator():
        bitmap[(bucket - 1) * width:bucket * width] = bits
    return bytes(bitmap)


def frequent_phrases(docs: DataFrame, text_col: str = "text", group_col: str = "lang", least: int = LEAST_COUNT,
                     longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times or more in their group (``grp``, ``phrase``,
    ``words``, ``n``), and the number of all words of each group (``grp``, ``n``)."""
    texts = docs.select(F.coalesce(F.col(group_col).cast("string"), F.lit(UNKNOWN)).cast("binary").alias("grp"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    levels, bitmaps = [], []
    for length in range(1, longest + 1):
        levels.append(stored(_counted(texts, length, least, bitmaps), "phrases").withColumn("words", F.lit(length)))
        if length < longest:
            bitmaps.append(docs.sparkSession.sparkContext.broadcast(_bitmap(levels[-1])))
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    return found.where("phrase IS NOT NULL").select("grp", "phrase", "words", "n"), levels[0].where("phrase IS NULL").select("grp", "n")


def mine_phrases(docs: DataFrame, text_col: str = "text", group_col: str = "lang", least: int = LEAST_COUNT, longest: int = LONGEST,
                 absorbed_percent: int = ABSORBED_PERCENT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each group by how firmly their words stand together.

    Letters A-Z are lower-cased. The marks ``.,;:!?`` and line breaks end a piece of text, and a phrase is two to
    ``longest`` words in a row within a piece. Its score compares its count ``a`` with those of its parts, ``l`` and ``r``, at
    the cut that gives the lowest score. A phrase goes if ``absorbed_percent`` of its occurrences or more lie in one longer
    phrase. Returned are the group, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the group) and ``score``.

    Null texts count as empty and a null group as ``und``. Repeated rows count each time, ties go to the phrase that
    comes first in byte order, other columns are ignored, and an empty table gives no rows.
    """
    found, totals = frequent_phrases(docs, text_col, group_col, least, longest)
    several = found.where("words > 1").withColumnRenamed("n", "a")
    cuts = several.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).withColumns({
        "first": F.expr("substring_index(phrase, ' ', cut)"), "rest": F.expr("substring_index(phrase, ' ', cut - words)")})
    scored = cuts.join(found.select("grp", F.col("phrase").alias("first"), F.col("n").alias("l")), ["grp", "first"]) \
        .join(found.select("grp", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["grp", "rest"]) \
        .withColumn("score", F.expr(f"CAST({SCORE_UNIT} AS DECIMAL(18, 0)) * a DIV (l + r)"))
    lowest = scored.groupBy("grp", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("low"))

    inner = F.expr("flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1), "
                   "start -> array_join(slice(split(phrase, ' ', -1), start, size), ' '))))")
    longer = several.where("words > 2").select("grp", F.explode(inner).alias("phrase"), "a").groupBy("grp", "phrase").agg(F.max("a").alias("longer"))
    kept = lowest.join(longer, ["grp", "phrase"], "left").where(F.expr(f"longer IS NULL OR 100 * longer < {absorbed_percent} * a"))
    order = Window.partitionBy("grp").orderBy(F.desc("low.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "grp").select(F.col("grp").alias(group_col), "rank", "phrase", "a", "low.l", "low.r", "n", "low.score")
