"""Refresh of the stored warehouse that reads new sheet rows and the parts they touch.

Staged rows, their summaries and the fact are kept in parts: by calendar month, and by a
hash for dates that the calendar lacks. Rows that merge in the fact are always in one part. New
rows change the parts they fall into. They may also name a client, project, task or person for
the first time, and then older entries that already carried this name get their keys: a small
list of the names in each part tells which parts these are. All other parts stay as they are.

All tables change in one step, together with the list of loads that they hold. A run that
stopped on its way changed nothing, and loading the same rows again adds none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.functions.parsing import flag_or_false
from worklens.operators import quality, warehouse
from worklens.operators.cleaning import ALLOCATION_COLUMNS, TIME_ENTRY_COLUMNS
from worklens.sources.versions import Change, parts_of, publish, read_stored, write_rows, written_rows

UNDATED_PARTS = 16
DIMENSIONS = {"dim_client": warehouse.dim_client, "dim_role": warehouse.dim_role, "dim_task": warehouse.dim_task,
              "dim_project": warehouse.dim_project, "dim_team_member": warehouse.dim_team_member}
FACT = "fact_project_activity"
# Of a fact without any rows, which has no part that could tell.
_FACT_SCHEMA = "activity_id string, team_member_id string, project_id string, role_id string, client_id string, task_id string, " \
               "date_id string, hours double, billable boolean, note string"


def _with_part(entries: DataFrame, start, end) -> DataFrame:
    """Entries with their ``part``: the month, or a hash of what stays of the entry in the fact if the calendar lacks its date."""
    rest = F.concat(F.lit("undated-"), F.pmod(F.xxhash64("hours", flag_or_false("billable"), "note"), F.lit(UNDATED_PARTS)))
    dated = F.col("date").between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))
    return entries.withColumn("part", F.when(dated, F.date_format("date", "yyyy-MM")).otherwise(rest))


def _names(rows: DataFrame, member: Column, *also: str) -> DataFrame:
    """The distinct names in ``rows`` that the fact looks up, with the columns ``also``."""
    kinds = F.array(*(F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in (
        ("client", F.col("client")), ("project", F.col("project")), ("task", F.col("task")), ("member", member))))
    return rows.select(*also, F.inline(kinds)).where("value IS NOT NULL").distinct()


def _texts(rows: DataFrame) -> set[str]:
    return {row[0] for row in rows.distinct().collect()}


def _planned(allocations: DataFrame) -> DataFrame:
    """Each combination of names once, with its earliest start and latest end: all that dimensions are made from."""
    return allocations.groupBy("client", "project", "role", "name", "task").agg(F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"))


def _dimension_changes(spark: SparkSession, place: str, allocations: DataFrame) -> tuple[list[Change], DataFrame, set[str]]:
    """What new allocations change in the dimensions, all planned names, and the parts of the fact with names that are new among them."""
    plans = _planned(allocations)
    before = read_stored(spark, place, "planned", schema=plans.schema)
    planned = write_rows(_planned(before.unionByName(plans)), place, "planned")
    rows = written_rows(spark, place, planned)
    # A further role of a known person gives that person's entries further rows.
    member = F.concat(F.coalesce(F.md5("role"), F.lit(" " * 32)), "name")
    new = _names(plans, member).join(_names(before, member), ["kind", "value"], "left_anti").select(
        "kind", F.when(F.col("kind") == "member", F.expr("substring(value, 33)")).otherwise(F.col("value")).alias("value"))
    named = read_stored(spark, place, "entry_names", schema="month string, kind string, value string").join(new, ["kind", "value"], "left_semi")
    return [planned, *(write_rows(make(rows), place, name) for name, make in DIMENSIONS.items())], rows, _texts(named.select("month"))


def loaded(spark: SparkSession, place: str) -> set[str]:
    """The loads whose rows the warehouse at ``place`` holds."""
    return parts_of(spark, place, "loads")


def refresh_warehouse(spark: SparkSession, place: str, entries: DataFrame, allocations: DataFrame, entry_loads: set[str] = frozenset(),
                      allocation_loads: set[str] = frozenset(), start=warehouse.CALENDAR_START, end=warehouse.CALENDAR_END) -> DataFrame:
    """Add newly landed, cleaned sheet rows to the warehouse at ``place``; its tables then equal a build from all rows so far.

    The loads that the rows come from are noted under the given names, see ``loaded``. If new allocations fail their
    checks, all new rows stay out, and the dimensions and the fact are skipped. If new entries fail theirs, they stay out and the
    fact is skipped. A skipped table is left as it was, and a later refresh catches up. Returns one row per table:
    its name, 'built' or 'skipped', and its number of rows (NULL when skipped).
    """
    span = f"{start} to {end}"
    first = not (spans := parts_of(spark, place, "calendar"))
    if spans - {span}:
        raise ValueError("a warehouse keeps its calendar; build another one for other dates")
    entries = _with_part(entries.select(*TIME_ENTRY_COLUMNS).distinct(), start, end).checkpoint()
    allocations = allocations.select(*ALLOCATION_COLUMNS).distinct().checkpoint()
    failed = {row.table_name for row in quality.warehouse_checks(entries, allocations).where("status = 'fail'").collect()}
    skipped = {*DIMENSIONS, FACT} if "stage_allocations" in failed else {FACT} if failed else set()

    calendar = warehouse.dim_date(spark, start, end)
    changes = [write_rows(calendar, place, "dim_date"), Change("calendar", {span: ""})] if first else []
    late = parts_of(spark, place, "late")
    if "dim_client" not in skipped:
        if not parts_of(spark, place, "planned") or not allocations.isEmpty():
            more, planned, named = _dimension_changes(spark, place, allocations)
            changes += [*more, Change("loads", dict.fromkeys(allocation_loads, ""))]
        else:
            planned, named = read_stored(spark, place, "planned"), set()
        late |= named
        landed = _texts(entries.select("part"))
        if FACT in skipped:
            changes.append(Change("late", dict.fromkeys(late, "")))
        elif landed or late or not parts_of(spark, place, "staged_entries"):
            old = read_stored(spark, place, "staged_entries", landed, entries.drop("part").schema)
            staged = write_rows(_with_part(old.unionByName(entries.drop("part")).distinct(), start, end), place, "staged_entries", "part", landed)
            rows = _with_part(written_rows(spark, place, staged), start, end)
            names = _names(rows.withColumn("month", F.col("part")), F.col("name"), "month", "part")
            rows = rows.unionByName(_with_part(read_stored(spark, place, "staged_entries", late - landed, entries.drop("part").schema), start, end))
            fact = warehouse.fact_project_activity(rows, planned, calendar, also=("part",))
            changes += [staged, write_rows(names, place, "entry_names", "part", landed), write_rows(fact, place, FACT, "part", landed | late),
                        Change("late", gone=tuple(late)), Change("loads", dict.fromkeys(entry_loads, ""))]
    publish(spark, place, changes)
    return _report(spark, place, skipped)


def _report(spark: SparkSession, place: str, skipped: set[str]) -> DataFrame:
    """The tables with their numbers of rows; each is a view under its name as well."""
    rows = []
    for name in ("dim_date", *DIMENSIONS, FACT):
        if name not in skipped:
            table = read_stored(spark, place, name, schema=_FACT_SCHEMA)
            table.createOrReplaceTempView(name)
        rows.append((name, "skipped", None) if name in skipped else (name, "built", table.count()))
    return spark.createDataFrame(rows, "table_name string, status string, row_count bigint")
