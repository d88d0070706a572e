"""Scan a folder tree of raw text log files, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.sources.sheets import MAX_FILE_AGE, files_per_batch, relative_path


def read_logs(spark: SparkSession, root: str, glob: str = "*.log") -> DataFrame:
    """One row per line of every file below ``root``, at any depth, whose name
    matches ``glob`` (so ``*.log`` skips ``.log.1`` and ``.out`` files).

    Columns: ``path`` (relative to ``root``) and ``value`` (the line without its
    line feed; empty lines included). Only a line feed ends a line, so a
    carriage return inside a line stays in its text.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
             .option("lineSep", "\n").text(root))
    return lines.select(relative_path(F.col("_metadata.file_path"), root).alias("path"), "value")


def log_stream(spark: SparkSession, root: str, glob: str = "*.log", max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the lines of newly arrived log files, oldest file first.

    A batch has a cost of its own, so by default batches grow with the number of files.
    """
    max_files_per_trigger = max_files_per_trigger or files_per_batch(spark, root, glob)
    lines = (spark.readStream.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
             .option("lineSep", "\n").option("maxFilesPerTrigger", str(max_files_per_trigger))
             .option("maxFileAge", MAX_FILE_AGE).text(root))
    return lines.select(relative_path(F.col("_metadata.file_path"), root).alias("path"), "value")
