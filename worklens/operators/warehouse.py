"""Staging relations, dimensions, calendar and the activity fact.

Five dimensions come from allocations only, so a value that appears only in
time entries gets a NULL key in the fact. Keys are MD5 hashes of the cleaned
text, and two of them are deliberately not unique: a project name shared by
clients and a person holding several roles.

Dimensions are small next to the fact's input but grow with the data, so no
join here forces a broadcast: adaptive execution broadcasts a side only when its
measured size is under the broadcast threshold and otherwise keeps the
sort-merge plan (splitting skewed keys).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worklens.functions.dates import is_weekend, iso_date, iso_weekday, month_name, weekday_name
from worklens.functions.keys import composite_key, surrogate_key
from worklens.functions.parsing import flag_or_false
from worklens.operators.cleaning import ALLOCATION_COLUMNS, TIME_ENTRY_COLUMNS

# Default calendar bounds of the warehouse's date dimension.
CALENDAR_START = "2023-07-03"
CALENDAR_END = "2023-09-04"

FACT_COLUMNS = ["activity_id", "team_member_id", "project_id", "role_id", "client_id", "task_id", "date_id",
                "hours", "billable", "note"]
DIM_DATE_COLUMNS = ["date_id", "date", "year", "month", "month_name", "day", "weekday_iso", "weekday_name",
                    "quarter", "is_weekend"]


def stage_allocations(landing: DataFrame) -> DataFrame:
    """The eight allocation columns with repeated rows removed (NULLs equal)."""
    return landing.select(*ALLOCATION_COLUMNS).distinct()


def stage_time_entries(landing: DataFrame) -> DataFrame:
    """The eight time-entry columns with repeated rows removed (NULLs equal)."""
    return landing.select(*TIME_ENTRY_COLUMNS).distinct()


def dimension(df: DataFrame, col: str, id_col: str, name_col: str) -> DataFrame:
    """Distinct values of ``col`` with their hash key; a NULL value gives (NULL, NULL)."""
    return df.select(col).distinct().select(surrogate_key(col).alias(id_col), F.col(col).alias(name_col))


def dim_client(allocations: DataFrame) -> DataFrame:
    """Each client of the allocations with the MD5 of its name."""
    return dimension(allocations, "client", "client_id", "client_name")


def dim_role(allocations: DataFrame) -> DataFrame:
    """Each role of the allocations with the MD5 of its name."""
    return dimension(allocations, "role", "role_id", "role_name")


def dim_task(allocations: DataFrame) -> DataFrame:
    """Each task of the allocations with the MD5 of its name."""
    return dimension(allocations, "task", "task_id", "task_name")


def dim_project(allocations: DataFrame) -> DataFrame:
    """Per (project, client): hash keys and the earliest start and latest end.

    ``project_id`` hashes the project name alone, so a name used by two
    clients gives two rows with the same id.
    """
    return (
        allocations.groupBy("project", "client")
        .agg(F.min("start_date").alias("project_start_date"), F.max("end_date").alias("project_end_date"))
        .select(
            surrogate_key("project").alias("project_id"),
            surrogate_key("client").alias("client_id"),
            F.col("project").alias("project_name"),
            "project_start_date",
            "project_end_date",
        )
    )


def dim_project_history(allocations: DataFrame, landed: str = "landed_at") -> DataFrame:
    """The versions of each project's planned span, as ever more exports landed.

    A version is what ``dim_project`` gives for all rows landed up to a moment. It is
    valid from the landing that brought its dates until the next change; the current
    version has no ``valid_to``. Rows are reduced to one per project, client and
    landing before any of them are put in order.
    """
    landings = allocations.groupBy("project", "client", landed).agg(F.min("start_date").alias("start"), F.max("end_date").alias("end"))
    pair = Window.partitionBy("project", "client").orderBy(landed)
    spans = landings.select("project", "client", F.col(landed).alias("valid_from"),
                            F.struct(F.min("start").over(pair).alias("start"), F.max("end").over(pair).alias("end")).alias("span"))
    in_order = Window.partitionBy("project", "client").orderBy("valid_from")
    changes = spans.withColumn("changed", ~F.col("span").eqNullSafe(F.lag("span").over(in_order))).where("changed")
    return changes.select(
        surrogate_key("project").alias("project_id"), surrogate_key("client").alias("client_id"), F.col("project").alias("project_name"),
        F.col("span.start").alias("project_start_date"), F.col("span.end").alias("project_end_date"),
        "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"))


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row that tells how a table changed: ``rows_before``, ``rows_after``,
    ``rows_added`` and ``rows_removed``. Rows compare in all columns, NULLs equal, and
    a row held several times counts as often."""
    both = before.withColumns({"__old": F.lit(1), "__new": F.lit(0)}).unionByName(after.withColumns({"__old": F.lit(0), "__new": F.lit(1)}))
    rows = both.groupBy(*after.columns).agg(F.sum("__old").alias("old"), F.sum("__new").alias("new"))
    totals = {"rows_before": F.col("old"), "rows_after": F.col("new"), "rows_added": F.greatest(F.col("new") - F.col("old"), F.lit(0)),
              "rows_removed": F.greatest(F.col("old") - F.col("new"), F.lit(0))}
    return rows.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(name) for name, n in totals.items()])


def dim_team_member(allocations: DataFrame) -> DataFrame:
    """Distinct (name, role) pairs; a person with two roles has two rows with one id."""
    return (
        allocations.select("name", "role")
        .distinct()
        .select(
            surrogate_key("name").alias("team_member_id"),
            surrogate_key("role").alias("role_id"),
            F.col("name").alias("team_member_name"),
        )
    )


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def date_spine(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    first, last = _as_date(start), _as_date(end)
    if first > last:
        raise ValueError(f"calendar start {first} is after its end {last}")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("date")
    )


def dim_date(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """The calendar dimension keyed by the MD5 of the ISO date text."""
    d = F.col("date")
    return date_spine(spark, start, end).select(
        surrogate_key(iso_date(d)).alias("date_id"),
        d.alias("date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        F.dayofmonth(d).alias("day"),
        iso_weekday(d).alias("weekday_iso"),
        weekday_name(d).alias("weekday_name"),
        F.quarter(d).alias("quarter"),
        is_weekend(d).alias("is_weekend"),
    )


def lookup(df: DataFrame, dim: DataFrame, left_key: str, right_key: str, keys: list[str]) -> DataFrame:
    """Left join that swaps a natural value for the dimension's ``keys``.

    Unmatched rows stay, with NULL keys; a NULL value never matches.
    """
    right = dim.select(F.col(right_key).alias("__lookup_key"), *keys)
    return df.join(right, df[left_key] == right["__lookup_key"], "left").drop("__lookup_key")


def fact_project_activity(entries: DataFrame, allocations: DataFrame, calendar: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Staged time entries looked up against every dimension.

    Each entry gives one row per team-member row of its name (so a person with
    k roles counts hours k times), a composite ``activity_id`` over the date,
    client, project, task, role and member keys (NULLs skipped), and a billable
    flag that is true only when the entry's is. Rows are made distinct last,
    so entries differing only in unmatched values merge. ``also`` names columns of
    the entries to keep besides.
    """
    date_keys = calendar.select("date", "date_id")
    clients = dim_client(allocations)
    # project_id is a hash of the name alone, so one row per name gives the same
    # ids as every (project, client) row without the fan-out the final distinct
    # would remove again.
    projects = dimension(allocations, "project", "project_id", "project_name")
    tasks = dim_task(allocations)
    members = dim_team_member(allocations)

    joined = lookup(entries, date_keys, "date", "date", ["date_id"])
    joined = lookup(joined, clients, "client", "client_name", ["client_id"])
    joined = lookup(joined, projects, "project", "project_name", ["project_id"])
    joined = lookup(joined, tasks, "task", "task_name", ["task_id"])
    joined = joined.join(
        members.select(F.col("team_member_name").alias("__member"), "team_member_id", "role_id"),
        F.col("name") == F.col("__member"), "left",
    )
    return joined.select(
        composite_key("date_id", "client_id", "project_id", "task_id", "role_id", "team_member_id").alias("activity_id"),
        "team_member_id", "project_id", "role_id", "client_id", "task_id", "date_id", "hours",
        flag_or_false("billable").alias("billable"),
        "note", *also,
    ).distinct()
