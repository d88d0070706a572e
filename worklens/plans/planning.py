"""Analytics over planned work (staged allocations)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worklens.functions.dates import utc_date
from worklens.operators.graph import connected_groups
from worklens.operators.intervals import overlap_stats
from worklens.plans.sheets import raw_time_entries, staged_allocations, staged_time_entries


def _multi_valued(df: DataFrame, key: str, value: str, count_name: str, list_name: str) -> DataFrame:
    rows = df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).select(key, value).distinct()
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias(count_name),
        F.array_sort(F.collect_list(value)).alias(list_name),
    ).where(F.col(count_name) >= 2)


def multi_role_members(spark: SparkSession, root: str) -> DataFrame:
    """People planned in at least two distinct roles, with the sorted role list.

    Such people are counted once per role in the fact and the hours report.
    """
    return _multi_valued(staged_allocations(spark, root), "name", "role", "roles", "role_list")


def projects_shared_across_clients(spark: SparkSession, root: str) -> DataFrame:
    """Project names planned under at least two distinct clients, with the sorted client list."""
    return _multi_valued(staged_allocations(spark, root), "project", "client", "clients", "client_list")


def allocation_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Per person: pairs of distinct staged allocations sharing a day, and the shared days."""
    return overlap_stats(staged_allocations(spark, root), "name", "start_date", "end_date")


def member_project_groups(spark: SparkSession, root: str) -> DataFrame:
    """People grouped into components connected through shared planned projects."""
    return connected_groups(staged_allocations(spark, root), "name", "project")


def stale_allocations(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Staged allocations that ended before ``as_of`` without the person logging any time on the project.

    ``as_of`` is the day of the latest time-entry export unless given. An
    allocation without a name or project can't have entries and is returned too.
    """
    day = as_of or raw_time_entries(spark, root).agg(utc_date(F.max("landed_at"))).first()[0]
    ended = staged_allocations(spark, root).where(F.col("end_date") < F.lit(day))
    worked = staged_time_entries(spark, root).select("name", "project")
    return ended.join(worked, ["name", "project"], "left_anti").select(
        "client", "project", "role", "name", "task", "start_date", "end_date", "estimated_hours",
        F.datediff(F.lit(day), "end_date").alias("days_since_end"))


def project_overruns(spark: SparkSession, root: str) -> DataFrame:
    """For each project, the first day on which all hours logged so far exceed all hours planned.

    Hours are summed per day before the running total, so its window holds one row
    per project and day.
    """
    pair = ["client", "project"]
    planned = staged_allocations(spark, root).groupBy(*pair).agg(F.sum("estimated_hours").alias("planned_hours"))
    days = staged_time_entries(spark, root).groupBy(*pair, "date").agg(F.sum("hours").alias("hours"))
    so_far = F.sum("hours").over(Window.partitionBy(*pair).orderBy("date"))
    over = days.withColumn("tracked_hours", so_far).join(planned, pair).where(
        F.col("tracked_hours") - F.col("planned_hours") >= 1e-6)
    return over.groupBy(*pair, "planned_hours").agg(
        F.min("date").alias("overrun_date"), F.min_by("tracked_hours", "date").alias("tracked_hours"))


# A Monday; days from Monday to Friday are numbered without gaps from here.
_FIRST_MONDAY = dt.date(1970, 1, 5)


def missing_timesheets(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Spans of working days before ``as_of`` for which a person was planned but logged no hours.

    ``as_of`` is the day of the latest time-entry export unless given. Overlapping plans
    are merged before they are turned into days, so each planned day of a person exists
    once. Weekends don't break a span.
    """
    day = as_of or raw_time_entries(spark, root).agg(utc_date(F.max("landed_at"))).first()[0]
    plans = staged_allocations(spark, root).where("name IS NOT NULL").groupBy("name", "start_date").agg(F.max("end_date").alias("end_date"))
    earlier = Window.partitionBy("name").orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    begins = plans.withColumn("reached", F.max("end_date").over(earlier)).withColumn("from", F.greatest("start_date", F.date_add("reached", 1)))
    last = F.least("end_date", F.date_sub(F.lit(day), 1))
    days = begins.where(F.col("from") <= last).select("name", F.explode(F.sequence("from", last)).alias("date"))
    number = F.datediff("date", F.lit(_FIRST_MONDAY))
    working = days.where(F.pmod(number, F.lit(7)) < 5).withColumn("number", F.floor(number / 7) * 5 + F.pmod(number, F.lit(7)))
    logged = staged_time_entries(spark, root).where("hours > 0").select("name", "date")
    missing = working.join(logged, ["name", "date"], "left_anti")
    span = F.col("number") - F.row_number().over(Window.partitionBy("name").orderBy("date"))
    return missing.withColumn("span", span).groupBy("name", "span").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count(F.lit(1)).alias("missing_days")).drop("span")
