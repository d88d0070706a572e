"""Sheet jobs over a landing folder of raw export rows.

The landing folder holds ``allocation_rows`` and ``time_entry_rows``: one row
per data row of every exported sheet, all sheet cells as text exactly as a CSV
reader returns them, with ``export_file`` naming the sheet and ``landed_at``
its arrival. Every job here is a function of ``(spark, root)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worklens.operators import cleaning, warehouse
from worklens.operators.fences import fence
from worklens.session import fresh_location
from worklens.sources.sheets import read_sheet
from worklens.sources.tables import append_path, read_raw, spread_coarse

SHEET_META = ["row_no"]

# A sheet row is identified by its file and its position in the file.
ROW_KEY = ["export_file", "row_no"]


def raw_allocations(spark: SparkSession, root: str) -> DataFrame:
    """The raw allocation sheet rows of the landing folder."""
    return read_raw(spark, root, "allocation_rows")


def raw_time_entries(spark: SparkSession, root: str) -> DataFrame:
    """The raw time-entry sheet rows of the landing folder."""
    return read_raw(spark, root, "time_entry_rows")


def cleaned_allocations(spark: SparkSession, root: str, distinct: bool = True) -> DataFrame:
    """Cleaned allocation rows of every export file, still tagged with the file.

    The fence at the end keeps filters that later steps infer (such as a
    lookup's NOT NULL key) above the cleaning, so every consumer of the
    cleaned rows within one job shares the same plan and Spark computes the
    per-file deduplication once and reuses it.
    """
    raw = spread_coarse(raw_allocations(spark, root), ROW_KEY).drop(*SHEET_META)
    return fence(cleaning.clean_allocations(raw, distinct=distinct))


def cleaned_time_entries(spark: SparkSession, root: str, distinct: bool = True) -> DataFrame:
    """Cleaned time-entry rows of every export file, still tagged with the file (fenced
    like the allocations)."""
    raw = spread_coarse(raw_time_entries(spark, root), ROW_KEY).drop(*SHEET_META)
    return fence(cleaning.clean_time_entries(raw, distinct=distinct))


def allocation_landing(spark: SparkSession, root: str) -> DataFrame:
    """The rows the allocation load appends: the eight cleaned columns of every file."""
    return cleaned_allocations(spark, root).select(*cleaning.ALLOCATION_COLUMNS)


def time_entry_landing(spark: SparkSession, root: str) -> DataFrame:
    """The rows the time-entry load appends: the eight cleaned columns of every file."""
    return cleaned_time_entries(spark, root).select(*cleaning.TIME_ENTRY_COLUMNS)


def staged_allocations(spark: SparkSession, root: str) -> DataFrame:
    """Staged allocations as a lazy DataFrame (nothing stored). Staging removes
    duplicates over all files, so they are not removed per file first."""
    return warehouse.stage_allocations(cleaned_allocations(spark, root, distinct=False))


def staged_time_entries(spark: SparkSession, root: str) -> DataFrame:
    """Staged time entries as a lazy DataFrame (nothing stored)."""
    return warehouse.stage_time_entries(cleaned_time_entries(spark, root, distinct=False))


def load_allocations(spark: SparkSession, root: str, landing_path: str | None = None) -> DataFrame:
    """Clean every exported allocation sheet and append its rows to the landing table.

    Returns the landing table read back. Loads are appends: running twice
    doubles the rows, and staging removes the repeats.
    """
    path = landing_path or fresh_location(spark, "landing-allocations")
    return append_path(allocation_landing(spark, root), path)


def load_time_entries(spark: SparkSession, root: str, landing_path: str | None = None) -> DataFrame:
    """Clean every exported time-entry sheet and append its rows to the landing table."""
    path = landing_path or fresh_location(spark, "landing-time-entries")
    return append_path(time_entry_landing(spark, root), path)


def stage_allocations(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of the allocations landing table: distinct rows of the eight columns."""
    return staged_allocations(spark, root)


def stage_time_entries(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of the time-entries landing table: distinct rows of the eight columns."""
    return staged_time_entries(spark, root)


def load_sheet_files(spark: SparkSession, source: str, sheet: str, landing_path: str, glob: str = "*.csv",
                     multi_line: bool = True) -> DataFrame:
    """Scan every landed CSV export of ``sheet`` ('allocations' or 'time_entries')
    below ``source``, clean each file on its own and append the rows to the
    landing table at ``landing_path``: one lazy plan ending in an append.
    Returns the landing table."""
    cleaners = {
        "allocations": (cleaning.clean_allocations, cleaning.ALLOCATION_COLUMNS),
        "time_entries": (cleaning.clean_time_entries, cleaning.TIME_ENTRY_COLUMNS),
    }
    clean, cols = cleaners[sheet]
    raw = spread_coarse(read_sheet(spark, source, glob, multi_line))
    return append_path(clean(raw).select(*cols), landing_path)
