"""Analytics over logged work (time entries), mostly from staged entries.

All are grouped aggregates with partial aggregation before the shuffle, so a
client holding a quarter of all entries adds one partial row per task rather
than a quarter of the rows to one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.functions.dates import is_weekend
from worklens.operators.cleaning import TIME_ENTRY_COLUMNS
from worklens.plans.sheets import cleaned_time_entries, raw_time_entries, staged_time_entries


def tracked_hours_by_client_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly hours, entries and distinct people per client."""
    return staged_time_entries(spark, root).groupBy("client", F.trunc("date", "month").alias("month")).agg(
        F.sum("hours").alias("hours"),
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("name").alias("people"),
    )


def billable_hours_by_client(spark: SparkSession, root: str) -> DataFrame:
    """Billable, non-billable and unknown hours per client, with the billable share."""
    b = F.col("billable")
    sums = staged_time_entries(spark, root).groupBy("client").agg(
        F.sum(F.when(b, F.col("hours")).otherwise(F.lit(0.0))).alias("billable_hours"),
        F.sum(F.when(~b, F.col("hours")).otherwise(F.lit(0.0))).alias("non_billable_hours"),
        F.sum(F.when(b.isNull(), F.col("hours")).otherwise(F.lit(0.0))).alias("unknown_hours"),
    )
    known = F.col("billable_hours") + F.col("non_billable_hours")
    return sums.withColumn("billable_share", F.when(known != 0, F.col("billable_hours") / known))


def member_day_totals(spark: SparkSession, root: str) -> DataFrame:
    """Hours, entries and distinct projects per person and day."""
    return staged_time_entries(spark, root).groupBy("name", "date").agg(
        F.sum("hours").alias("hours"),
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("project").alias("projects"),
    )


def weekend_hours_by_member(spark: SparkSession, root: str) -> DataFrame:
    """Hours, distinct days and entries logged on Saturdays and Sundays, per person."""
    return staged_time_entries(spark, root).where(is_weekend("date")).groupBy("name").agg(
        F.sum("hours").alias("weekend_hours"),
        F.count_distinct("date").alias("weekend_days"),
        F.count(F.lit(1)).alias("weekend_entries"),
    )


def entry_hour_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Entries that exist in several versions differing in hours (loads append edits)."""
    keys = ["client", "project", "name", "task", "date", "note"]
    return staged_time_entries(spark, root).groupBy(*keys).agg(
        F.count_distinct("hours").alias("versions"),
        F.min("hours").alias("min_hours"),
        F.max("hours").alias("max_hours"),
    ).where(F.col("versions") >= 2)


def entry_first_seen_export(spark: SparkSession, root: str) -> DataFrame:
    """For each distinct cleaned entry: the earliest file holding it (by landing time,
    then file name), that file's landing time, and how many files hold it.

    Cleaning removes duplicates within a file, so an entry occurs at most once
    per file and its row count is its number of files.
    """
    first = F.min(F.struct("landed_at", "export_file"))
    return cleaned_time_entries(spark, root).groupBy(*TIME_ENTRY_COLUMNS).agg(
        first.alias("__first"), F.count(F.lit(1)).alias("export_count")
    ).select(*TIME_ENTRY_COLUMNS, F.col("__first.export_file").alias("first_export_file"),
             F.col("__first.landed_at").alias("first_landed_at"), "export_count")


def _utc_date(ts) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def entry_landing_lag(spark: SparkSession, root: str) -> DataFrame:
    """Loaded entries and hours by whole weeks between the work date and the file's
    landing day (UTC); repeats across files count each time."""
    lag_days = F.datediff(_utc_date(F.col("landed_at")), F.col("date"))
    return cleaned_time_entries(spark, root).groupBy(
        F.floor(lag_days / 7).cast("long").alias("lag_weeks")
    ).agg(F.count(F.lit(1)).alias("entries"), F.sum("hours").alias("hours"))


def export_duplicate_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per export file: raw rows, rows kept by cleaning, and kept rows that merely
    repeat a kept row of an earlier file (by landing time, then file name).

    Repeats are counted without joining rows back: each distinct entry's first
    file is found by one aggregation, and a file's repeats are its kept rows
    minus the entries it delivered first. Both aggregations start from the same
    cleaned rows, so the cleaning runs once and its exchange is reused.
    """
    clean = cleaned_time_entries(spark, root).select("export_file", "landed_at", *TIME_ENTRY_COLUMNS)
    raw = raw_time_entries(spark, root).groupBy("export_file").agg(
        F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("raw_rows"))
    kept = clean.groupBy("export_file").agg(F.count(F.lit(1)).alias("clean_rows"))
    firsts = clean.groupBy(*TIME_ENTRY_COLUMNS).agg(F.min(F.struct("landed_at", "export_file")).alias("__first")) \
        .groupBy(F.col("__first.export_file").alias("export_file")).agg(F.count(F.lit(1)).alias("first_rows"))
    return raw.join(kept, "export_file", "left").join(firsts, "export_file", "left").select(
        "export_file", "landed_at", "raw_rows",
        F.coalesce(F.col("clean_rows"), F.lit(0)).cast("long").alias("clean_rows"),
        (F.coalesce(F.col("clean_rows"), F.lit(0)) - F.coalesce(F.col("first_rows"), F.lit(0))).cast("long")
        .alias("repeated_rows"),
    )


def approx_members_per_project(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct people per project (HyperLogLog++, ~1% standard error)."""
    return staged_time_entries(spark, root).groupBy("project").agg(
        F.approx_count_distinct("name", rsd).cast("double").alias("est_people"))


def approx_hours_percentiles_by_client(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of positive entry hours per client,
    in one pass (rank error at most n / accuracy)."""
    q = F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy)
    return staged_time_entries(spark, root).where(F.col("hours") > 0).groupBy("client").agg(q.alias("__q")).select(
        "client", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99"))
