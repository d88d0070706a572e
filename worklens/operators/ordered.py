"""Ordered running counts within a key that scale with hot keys.

A plain ``sum(...) over (partition by key order by pos)`` sends every row of a
key to one task, so one file holding a third of all lines would run on a
single core. ``running_count`` computes the same prefix sum in two levels:

1. rows are cut into blocks of ``block_size`` positions (``pos div
   block_size``); a window per (key, block) gives the count within the block;
2. per-block totals (one row per block) get an exclusive running sum per key,
   the block's offset, which is joined back on (key, block).

Each window partition then holds at most ``block_size`` rows, or one row per
block, so no task ever sees a whole key. Blocks are dealt over all of the session's
shuffle partitions, which are not merged again: a task sorts its rows in memory, and
merged partitions would take several times as much.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 1 << 16


def _dealt(blocked: DataFrame, key: str) -> DataFrame:
    """Rows with whole blocks together, over as many tasks as the session's shuffles have partitions."""
    return blocked.repartition(int(blocked.sparkSession.conf.get("spark.sql.shuffle.partitions")), key, "__block")


def running_count(df: DataFrame, key: str, pos: str, flag: Column, out: str,
                  block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Add ``out``: the number of rows with ``flag`` true among the key's rows
    with position <= this row's position (positions unique within a key)."""
    blocked = df.withColumn("__flag", F.coalesce(flag, F.lit(False)).cast("long")).withColumn(
        "__block", F.floor(F.col(pos) / F.lit(block_size)).cast("long"))
    within = Window.partitionBy(key, "__block").orderBy(pos).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = blocked.groupBy(key, "__block").agg(F.sum("__flag").alias("__block_total"))
    before = Window.partitionBy(key).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, "__block", F.coalesce(F.sum("__block_total").over(before), F.lit(0)).alias("__offset"))
    return (_dealt(blocked, key).withColumn("__within", F.sum("__flag").over(within)).join(offsets, [key, "__block"], "inner")
            .withColumn(out, F.col("__offset") + F.col("__within"))
            .drop("__flag", "__block", "__within", "__offset"))


def last_flagged(df: DataFrame, key: str, pos: str, flag: Column, out: str,
                 block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Add ``out``: the last position with ``flag`` true among the key's rows up to this
    one, NULL if there is none. Works in blocks, as ``running_count`` does."""
    blocked = df.withColumn("__at", F.when(flag, F.col(pos))).withColumn(
        "__block", F.floor(F.col(pos) / F.lit(block_size)).cast("long"))
    ends = blocked.groupBy(key, "__block").agg(F.max("__at").alias("__end"))
    before = Window.partitionBy(key).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = ends.select(key, "__block", F.max("__end").over(before).alias("__earlier"))
    within = Window.partitionBy(key, "__block").orderBy(pos).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (_dealt(blocked, key).withColumn("__within", F.max("__at").over(within)).join(earlier, [key, "__block"], "inner")
            .withColumn(out, F.coalesce("__within", "__earlier"))
            .drop("__at", "__block", "__within", "__earlier"))
