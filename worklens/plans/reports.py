"""Report jobs over a landing folder: the hours report and its variants.

The report reads the landing tables as loaded (not staged), repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.operators import reports
from worklens.plans.sheets import allocation_landing, staged_allocations, staged_time_entries, time_entry_landing


def hours_report(spark: SparkSession, root: str, min_hours: float = reports.DEFAULT_MIN_HOURS) -> DataFrame:
    """Tracked against allocated hours per person and role (see ``operators.reports``)."""
    return reports.hours_report(time_entry_landing(spark, root), allocation_landing(spark, root), min_hours)


def hours_report_by_date(spark: SparkSession, root: str, min_hours: float = reports.DEFAULT_MIN_HOURS) -> DataFrame:
    """The hours report with the entry date added to the key."""
    return reports.hours_report(time_entry_landing(spark, root), allocation_landing(spark, root), min_hours,
                                by_date=True)


def hours_report_latest_date(spark: SparkSession, root: str,
                             min_hours: float = reports.DEFAULT_MIN_HOURS) -> DataFrame:
    """The hours report with the latest date of the person's positive entries."""
    return reports.hours_report(time_entry_landing(spark, root), allocation_landing(spark, root), min_hours,
                                latest_date=True)


def report_join_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Per person and role: entries, allocations, pairs and plain sums behind the report."""
    return reports.report_join_fanout(time_entry_landing(spark, root), allocation_landing(spark, root))


def project_tracked_vs_allocated(spark: SparkSession, root: str) -> DataFrame:
    """Planned against logged hours per (client, project), without the report's inflation.

    Both sides are aggregated and then combined by a union and a second
    aggregation rather than a full outer join, so NULL client or project is a
    group like any other and projects on only one side get zeros.
    """
    entries = staged_time_entries(spark, root).groupBy("client", "project").agg(
        F.sum("hours").alias("tracked_hours"),
        F.count(F.lit(1)).alias("entry_count"),
        F.lit(0).cast("long").alias("allocated_hours"),
        F.lit(0).cast("long").alias("allocation_count"),
    )
    allocations = staged_allocations(spark, root).groupBy("client", "project").agg(
        F.lit(0.0).alias("tracked_hours"),
        F.lit(0).cast("long").alias("entry_count"),
        F.sum("estimated_hours").alias("allocated_hours"),
        F.count(F.lit(1)).alias("allocation_count"),
    )
    return entries.unionByName(allocations).groupBy("client", "project").agg(
        F.sum("tracked_hours").alias("tracked_hours"),
        F.sum("entry_count").alias("entry_count"),
        F.sum("allocated_hours").alias("allocated_hours"),
        F.sum("allocation_count").alias("allocation_count"),
    )


def weekly_planned_vs_tracked(spark: SparkSession, root: str) -> DataFrame:
    """Planned (allocation estimates spread over their days) against tracked hours per
    person and ISO week, from the staged tables."""
    return reports.weekly_planned_vs_tracked(staged_time_entries(spark, root), staged_allocations(spark, root))
