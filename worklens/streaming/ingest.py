"""Incremental sheet ingestion with Structured Streaming.

Newly landed export files are listed by a file stream, oldest first, and read by
the column names in their own headers. Each micro-batch is cleaned exactly as the batch load cleans (per file, so
duplicates collapse only within a file) and written to the landing table
under its own batch folder, replacing that folder if the batch is replayed. The
folder's name holds the checkpoint's id, so a new checkpoint never replaces rows
that an earlier one landed.

The stream's checkpoint is the durable record of which files were processed:
a batch's files are committed only after its rows are written, a restart
resumes with the first uncommitted batch, and a replayed batch overwrites its
own folder instead of appending a second copy. So every file lands exactly
once however often the job is stopped and started, and a run that finds no
new file appends nothing.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from worklens.operators import cleaning
from worklens.sources.sheets import landed_files, read_sheets_by_name

SHEETS = {
    "allocations": (
        ["client", "project", "role", "name", "task", "start_date", "end_date", "estimated_hours"],
        cleaning.clean_allocations,
        cleaning.ALLOCATION_COLUMNS,
    ),
    "time_entries": (
        ["client", "project", "name", "task", "date", "hours", "note", "billable"],
        cleaning.clean_time_entries,
        cleaning.TIME_ENTRY_COLUMNS,
    ),
}


def _writer(spark: SparkSession, source: str, columns: list[str], clean: Callable[[DataFrame], DataFrame],
            out_cols: list[str], landing: str, checkpoint: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        paths = [row.path for row in batch.collect()]  # at most max_files_per_trigger
        if paths:
            run = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
            rows = read_sheets_by_name(spark, paths, source, columns)
            clean(rows).select(*out_cols).write.mode("overwrite").parquet(f"{landing}/batch={run}-{batch_id}")

    return write_batch


def ingest_new(spark: SparkSession, source: str, sheet: str, landing: str, checkpoint: str,
               glob: str = "*.csv", max_files_per_trigger: int = 64, with_batch: bool = False) -> DataFrame:
    """Clean and append the ``sheet`` files ('allocations' or 'time_entries') that
    landed below ``source`` since the last run; returns the landing table, if asked
    with the ``batch`` that brought each row.

    Runs until every available file is processed, then stops
    (``availableNow``), so it can be scheduled like a batch job.
    """
    columns, clean, out_cols = SHEETS[sheet]
    writer = _writer(spark, source, columns, clean, out_cols, landing, checkpoint)
    query = (landed_files(spark, source, glob, max_files_per_trigger).writeStream.foreachBatch(writer)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_landing(spark, landing, [*out_cols, "batch"] if with_batch else out_cols)


def landed_batches(landing: DataFrame) -> set[str]:
    """The batches of a landing table, by which it is partitioned."""
    return {row[0] for row in landing.select("batch").distinct().collect()}


def read_landing(spark: SparkSession, landing: str, cols: list[str]) -> DataFrame:
    """The landing table written by ``ingest_new``: every batch's rows."""
    try:
        return spark.read.parquet(landing).select(*cols)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], _landing_schema(cols))
        raise


def _landing_schema(cols: list[str]) -> str:
    types = {"start_date": "date", "end_date": "date", "date": "date", "estimated_hours": "bigint",
             "hours": "double", "billable": "boolean"}
    return ", ".join(f"{c} {types.get(c, 'string')}" for c in cols)
