"""Overlap statistics of date intervals per key, without pairing intervals.

For a key's inclusive intervals [start, end], the number of overlapping pairs
and the total number of shared days follow from counts per day:

- put +1 at each start day and -1 at each (end + 1) day, aggregated per
  (key, day); the running sum ``active`` after a day is the number of
  intervals covering it and every day up to the next event day;
- intervals starting on day t overlap all earlier-started intervals still
  active on t (``active - starts``) and each other (``starts choose 2``);
- summing ``active choose 2`` times the gap to the next event day counts, for
  every day, the pairs sharing it, which equals the shared days summed over
  pairs.

The window runs per key over distinct event days, so its size is bounded by
the calendar span, not by the number of intervals, and a key holding a third
of all rows is pre-aggregated to at most two rows per day before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def overlap_stats(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Per key with at least one overlapping pair: ``overlapping_pairs`` (unordered
    pairs sharing at least one day) and ``overlap_days`` (shared days summed over
    those pairs). Rows with a NULL key or bound are ignored."""
    rows = df.where(F.col(key).isNotNull() & F.col(start).isNotNull() & F.col(end).isNotNull())
    events = rows.select(
        key,
        F.explode(F.array(
            F.struct(F.col(start).alias("day"), F.lit(1).alias("starts"), F.lit(0).alias("stops")),
            F.struct(F.date_add(F.col(end), 1).alias("day"), F.lit(0).alias("starts"), F.lit(1).alias("stops")),
        )).alias("e"),
    ).select(key, "e.day", "e.starts", "e.stops")
    per_day = events.groupBy(key, "day").agg(F.sum("starts").alias("starts"), F.sum("stops").alias("stops"))
    w = Window.partitionBy(key).orderBy("day")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stats = per_day.select(
        key,
        "starts",
        F.sum(F.col("starts") - F.col("stops")).over(running).alias("active"),
        F.datediff(F.lead("day").over(w), F.col("day")).alias("span"),
    )
    per_key = stats.groupBy(key).agg(
        F.sum(F.col("starts") * (F.col("active") - F.col("starts")) + F.col("starts") * (F.col("starts") - 1) / 2)
        .cast("long").alias("overlapping_pairs"),
        F.sum(F.coalesce(F.col("active") * (F.col("active") - 1) / 2 * F.col("span"), F.lit(0)))
        .cast("long").alias("overlap_days"),
    )
    return per_key.where(F.col("overlapping_pairs") > 0)
