"""Warehouse jobs over a landing folder: dimensions, fact, checks and the full build."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.functions.dates import utc_date
from worklens.functions.keys import surrogate_key
from worklens.operators import quality, warehouse
from worklens.plans.sheets import (cleaned_allocations, cleaned_time_entries, raw_allocations, raw_time_entries,
                                   staged_allocations, staged_time_entries)
from worklens.session import checkpoint_root, fresh_location, warehouse_location
from worklens.sources.tables import materialize, stored
from worklens.sources.versions import publish, read_stored, write_rows


def _store(df: DataFrame, label: str, location: str | None) -> DataFrame:
    return materialize(df, label, "table", location)


def dim_client(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Client dimension: each client in staged allocations with its hash key; stored."""
    return _store(warehouse.dim_client(staged_allocations(spark, root)), "dim_client", location)


def dim_role(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Role dimension: each role in staged allocations with its hash key; stored."""
    return _store(warehouse.dim_role(staged_allocations(spark, root)), "dim_role", location)


def dim_task(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Task dimension: each task in staged allocations with its hash key; stored."""
    return _store(warehouse.dim_task(staged_allocations(spark, root)), "dim_task", location)


def dim_project(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Project dimension per (project, client) with the planned span; stored."""
    return _store(warehouse.dim_project(staged_allocations(spark, root)), "dim_project", location)


def dim_project_history(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """How each project's planned span changed from export to export; stored."""
    return _store(warehouse.dim_project_history(cleaned_allocations(spark, root, distinct=False)), "dim_project_history", location)


def dim_team_member(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Team-member dimension per (name, role); stored."""
    return _store(warehouse.dim_team_member(staged_allocations(spark, root)), "dim_team_member", location)


def fact_frame(spark: SparkSession, root: str, start=warehouse.CALENDAR_START,
               end=warehouse.CALENDAR_END) -> DataFrame:
    """The activity fact as a lazy DataFrame over the given calendar bounds."""
    calendar = warehouse.dim_date(spark, start, end)
    return warehouse.fact_project_activity(staged_time_entries(spark, root), staged_allocations(spark, root),
                                           calendar)


def fact_project_activity(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Activity fact over the default calendar; stored, replacing any earlier version."""
    return _store(fact_frame(spark, root), "fact_project_activity", location)


def warehouse_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """The fourteen declared checks on both staging relations, one row per check."""
    return quality.warehouse_checks(staged_time_entries(spark, root), staged_allocations(spark, root))


def allocation_expression_checks(spark: SparkSession, root: str) -> DataFrame:
    """Dates in order and non-negative estimates on staged allocations."""
    return quality.run_checks(staged_allocations(spark, root), "stage_allocations",
                              quality.ALLOCATION_EXPRESSION_CHECKS).select("check_name", "failures", "status")


def fact_hours_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The fact rolled up by calendar month and weekend flag through the calendar."""
    calendar = warehouse.dim_date(spark)
    fact = fact_frame(spark, root).where(F.col("date_id").isNotNull())
    return (
        fact.join(calendar.select("date_id", "year", "month", "is_weekend"), "date_id")
        .groupBy("year", "month", "is_weekend")
        .agg(
            F.sum("hours").alias("hours"),
            F.count(F.lit(1)).alias("fact_rows"),
            F.sum(F.when(F.col("billable"), F.col("hours")).otherwise(F.lit(0.0))).alias("billable_hours"),
        )
    )


def unmatched_time_entries(spark: SparkSession, root: str) -> DataFrame:
    """Entry groups whose client, project, task or person has no dimension row.

    Entries are aggregated per (client, project, name, task) first, so each
    lookup joins one row per group; each lookup is a left join against the
    distinct names of one dimension.
    """
    allocations = staged_allocations(spark, root)
    groups = staged_time_entries(spark, root).groupBy("client", "project", "name", "task").agg(
        F.count(F.lit(1)).alias("entry_count"), F.sum("hours").alias("hours"))

    def flag(df: DataFrame, col: str, values: DataFrame, flag_name: str) -> DataFrame:
        known = values.where(F.col("__v").isNotNull()).distinct().withColumn("__hit", F.lit(True))
        joined = df.join(known, df[col] == known["__v"], "left")
        return joined.withColumn(flag_name, F.col("__hit").isNull()).drop("__v", "__hit")

    out = flag(groups, "client", allocations.select(F.col("client").alias("__v")), "client_missing")
    out = flag(out, "project", allocations.select(F.col("project").alias("__v")), "project_missing")
    out = flag(out, "task", allocations.select(F.col("task").alias("__v")), "task_missing")
    out = flag(out, "name", allocations.select(F.col("name").alias("__v")), "member_missing")
    return out.where("client_missing OR project_missing OR task_missing OR member_missing").select(
        "client", "project", "name", "task", "client_missing", "project_missing", "task_missing",
        "member_missing", "entry_count", "hours")


def entries_outside_project_window(spark: SparkSession, root: str) -> DataFrame:
    """Staged entries dated outside the planned span of their client's project.

    The project row is matched on the project name and the hash of the entry's
    client, which identifies one row of the project dimension.
    """
    projects = warehouse.dim_project(staged_allocations(spark, root)).select(
        "project_name", F.col("client_id").alias("__client_id"), "project_start_date", "project_end_date")
    entries = staged_time_entries(spark, root).withColumn("__client_id", surrogate_key("client"))
    joined = entries.join(
        projects,
        (entries["project"] == projects["project_name"]) & (entries["__client_id"] == projects["__client_id"]),
        "inner",
    )
    days = (F.when(F.col("date") < F.col("project_start_date"), F.datediff("project_start_date", "date"))
            .when(F.col("date") > F.col("project_end_date"), F.datediff("date", "project_end_date")))
    return joined.withColumn("days_outside", days).where(F.col("days_outside").isNotNull()).select(
        "client", "project", "name", "task", "date", "hours", "note", "billable", "project_start_date",
        "project_end_date", F.col("days_outside").cast("int").alias("days_outside"))


def _tables(entries: DataFrame, allocations: DataFrame, calendar: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """How each table of the warehouse is made from staging."""
    return {
        "dim_date": lambda: calendar,
        "dim_client": lambda: warehouse.dim_client(allocations),
        "dim_role": lambda: warehouse.dim_role(allocations),
        "dim_task": lambda: warehouse.dim_task(allocations),
        "dim_project": lambda: warehouse.dim_project(allocations),
        "dim_team_member": lambda: warehouse.dim_team_member(allocations),
        "fact_project_activity": lambda: warehouse.fact_project_activity(entries, allocations, calendar),
    }


def _store_tables(tables: dict[str, Callable[[], DataFrame]], base: str) -> dict[str, DataFrame]:
    """Store all tables at ``base``, replace their earlier versions in one step and register each under its name.
    They are independent, so small dimensions overlap with the fact instead of queueing behind it."""
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        jobs = [pool.submit(lambda name, make: write_rows(make(), base, name), name, make) for name, make in tables.items()]
        changes = [job.result() for job in jobs]
    spark = SparkSession.active()
    publish(spark, base, changes)
    found = {name: read_stored(spark, base, name) for name in tables}
    for name, rows in found.items():
        rows.createOrReplaceTempView(name)
    return found


def build_warehouse(spark: SparkSession, root: str, location: str | None = None,
                    start=warehouse.CALENDAR_START, end=warehouse.CALENDAR_END,
                    entries: DataFrame | None = None, allocations: DataFrame | None = None) -> DataFrame:
    """Stage both landing tables, run the fourteen checks, then store the calendar,
    five dimensions and the fact, each replacing its earlier version.

    A failed check on staged allocations skips the five allocation dimensions
    and the fact; a failed check on staged time entries skips the fact; the
    calendar never waits on a check. A skipped table is left as it was.
    Returns one row per table: name, 'built' or 'skipped', and the stored row
    count (NULL when skipped).
    """
    checkpoint_root(spark)
    base = location or warehouse_location(spark)
    staged_entries = warehouse.stage_time_entries(entries) if entries is not None else staged_time_entries(spark, root)
    staged_allocs = (warehouse.stage_allocations(allocations) if allocations is not None
                     else staged_allocations(spark, root))
    # Staging feeds the checks and every table; store it once so the landing
    # tables are cleaned and deduplicated a single time and lineage is cut.
    staged_entries = staged_entries.checkpoint()
    staged_allocs = staged_allocs.checkpoint()

    checks = quality.warehouse_checks(staged_entries, staged_allocs)
    failed = {row["table_name"] for row in checks.where(F.col("status") == "fail").select("table_name").distinct().collect()}
    allocations_ok = "stage_allocations" not in failed
    entries_ok = "stage_time_entries" not in failed

    tables = _tables(staged_entries, staged_allocs, warehouse.dim_date(spark, start, end))
    ready = {name: name == "dim_date" or (allocations_ok and (entries_ok or name != "fact_project_activity")) for name in tables}
    built = _store_tables({name: make for name, make in tables.items() if ready[name]}, base)
    statuses = [(name, "built", built[name].count()) if ready[name] else (name, "skipped", None) for name in tables]
    return spark.createDataFrame(statuses, "table_name string, status string, row_count bigint")


def warehouse_refresh_changes(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Refresh the warehouse with the exports of each sheet's latest landing day, and
    count per table the rows that this added and removed.

    The warehouse is built without that day's exports, then with them. Both versions
    are stored, and the tables' names lead to the new one. A sheet row is staged once,
    with the time of its first landing, which tells the versions it belongs to.
    """
    base = location or fresh_location(spark, "warehouse")
    staged, latest = [], []
    for raw, cleaned in ((raw_time_entries, cleaned_time_entries), (raw_allocations, cleaned_allocations)):
        rows = cleaned(spark, root, distinct=False).drop("export_file")
        columns = [c for c in rows.columns if c != "landed_at"]
        staged.append(stored(rows.groupBy(*columns).agg(utc_date(F.min("landed_at")).alias("landed_on")), "staged-sheet"))
        latest.append(raw(spark, root).agg(utc_date(F.max("landed_at"))).first()[0])
    calendar = warehouse.dim_date(spark)
    earlier = [rows.where(F.col("landed_on") < F.lit(day)).drop("landed_on") for rows, day in zip(staged, latest)]
    before = _store_tables(_tables(*earlier, calendar), f"{base}/before")
    after = _store_tables(_tables(*[rows.drop("landed_on") for rows in staged], calendar), f"{base}/after")
    changes = [warehouse.row_changes(before[name], after[name]).select(F.lit(name).alias("table_name"), "*") for name in after]
    return reduce(DataFrame.unionByName, changes)
