"""The scheduled daily refresh: ingest newly landed sheets, then bring the warehouse up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.plans.refresh import loaded, refresh_warehouse
from worklens.streaming.ingest import ingest_new, landed_batches


def daily_sheet_refresh(spark: SparkSession, allocation_source: str, entry_source: str, state: str,
                        warehouse: str) -> DataFrame:
    """Ingest new allocation and time-entry files, then refresh the warehouse with them.

    ``state`` holds the landing tables and the ingestion checkpoints; reusing
    it across runs makes each run pick up only newly landed files. The refresh
    starts only after both ingests have committed, and reads the batches that the
    warehouse doesn't hold yet, so a run with no new file changes no table. Returns
    a status row per table.
    """
    held, new, names = loaded(spark, warehouse), [], []
    for sheet, source in (("allocations", allocation_source), ("time_entries", entry_source)):
        landing = ingest_new(spark, source, sheet, f"{state}/landing/{sheet}", f"{state}/checkpoints/{sheet}", with_batch=True)
        batches = landed_batches(landing) - held
        new.append(landing.where(F.col("batch").isin(*batches)) if batches else landing.limit(0))
        names.append(batches)
    return refresh_warehouse(spark, warehouse, new[1], new[0], names[1], names[0])


def load_both_sheets(spark: SparkSession, allocation_source: str, entry_source: str, state: str) -> DataFrame:
    """Load the allocation and time-entry files not loaded yet; returns both landing tables together.

    ``sheet`` tells which table a row is from; columns its sheet lacks are NULL.
    ``state`` holds the landing tables and the record of loaded files.
    """
    loaded = [ingest_new(spark, source, sheet, f"{state}/landing/{sheet}", f"{state}/checkpoints/{sheet}").withColumn("sheet", F.lit(sheet))
              for sheet, source in (("allocations", allocation_source), ("time_entries", entry_source))]
    return loaded[0].unionByName(loaded[1], allowMissingColumns=True).select(
        "sheet", "client", "project", "role", "name", "task", "start_date", "end_date", "estimated_hours", "date", "hours", "note", "billable")
