"""Streaming log counts: running totals and watermarked hourly windows.

Both read newly arrived ``.log`` files as a file stream, oldest first, and
parse them with the batch parser.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.operators.logs import log_counts, parse_logs
from worklens.sources.logs import log_stream
from worklens.sources.versions import read_stored, replace_table

STATE_PARTITIONS = 16


@contextmanager
def small_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in ``STATE_PARTITIONS`` partitions at most.

    Every batch stores each partition of the state anew, and counts per component and hour are few however
    many lines arrive. A stream that goes on from a checkpoint keeps the number it began with.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), STATE_PARTITIONS)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def running_log_counts(spark: SparkSession, source: str, published: str, checkpoint: str,
                       keys=("component", "hour"), glob: str = "*.log", max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep line counts per (component, hour) current as log files arrive.

    The counts are keyed streaming state held in the checkpoint, so a restart
    resumes after the last committed batch of files and never counts a file
    twice. After each batch the complete, updated counts replace the table
    ``log_counts`` at ``published`` in one step. Returns that table, which is
    empty as long as no file has arrived.
    """
    counts = log_counts(parse_logs(log_stream(spark, source, glob, max_files_per_trigger)), keys)

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, published, "log_counts")

    with small_state(spark):
        query = (counts.writeStream.outputMode("complete").foreachBatch(publish)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_stored(spark, published, "log_counts", schema=counts.schema)


def watermarked_window_counts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                              lateness: str = "2 hours", window: str = "1 hour", glob: str = "*.log",
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly event-time window counts per component that are emitted once the
    watermark (latest event time seen minus ``lateness``) passes the window's
    end; lines arriving later than that are dropped.

    Results go to a Parquet file sink, which records committed batches so that
    each finalized window is written exactly once. Returns the sink's rows.
    """
    parsed = parse_logs(log_stream(spark, source, glob, max_files_per_trigger)).where(F.col("ts").isNotNull())
    counts = (parsed.withWatermark("ts", lateness)
              .groupBy(F.window("ts", window).alias("w"), "component")
              .agg(F.count(F.lit(1)).alias("log_count"))
              .select("component", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "log_count"))
    with small_state(spark):
        query = (counts.writeStream.outputMode("append").format("parquet").option("path", sink)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(sink)
