"""Jobs that keep the sheets right: rejected rows, changed plans, and hours followed through the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.functions.parsing import parse_date, to_number
from worklens.functions.text import null_if_missing
from worklens.operators import warehouse
from worklens.operators.cleaning import ALLOCATION_COLUMNS, TIME_ENTRY_REQUIRED
from worklens.plans.sheets import (ROW_KEY, cleaned_allocations, raw_allocations, raw_time_entries, staged_allocations, staged_time_entries,
                                   time_entry_landing)
from worklens.session import fresh_location
from worklens.sources.tables import materialize, spread_coarse
from worklens.sources.versions import publish, read_stored, write_rows

_PARSERS = {"start_date": parse_date, "end_date": parse_date, "date": parse_date, "hours": to_number}


def _rejected(rows: DataFrame, sheet: str, required: list[str], order: tuple[str, str] | None = None) -> DataFrame:
    """Rows with a required cell that cleaning can't read, or two dates out of order, and the ``reasons``."""
    read = rows.withColumn("cells", F.struct(*(_PARSERS.get(c, lambda cell: cell)(null_if_missing(c)).alias(c) for c in required)))

    def faulty(name: str) -> Column:
        value = F.col(f"cells.{name}")
        return value.isNull() | F.isnan(value) if name == "hours" else value.isNull()

    faults = [F.when(faulty(c), F.lit(c)) for c in required]
    if order:
        faults.append(F.when(F.col(f"cells.{order[1]}") < F.col(f"cells.{order[0]}"), F.lit("date_order")))
    return read.withColumn("reasons", F.array_compact(F.array(*faults))).where(F.size("reasons") > 0).drop("cells").withColumn("sheet", F.lit(sheet))


def rejected_sheet_rows(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Quarantine: sheet rows that the loads drop for their content, as they were typed, with every fault; stored."""
    plans = _rejected(spread_coarse(raw_allocations(spark, root), ROW_KEY), "allocations", ["start_date", "end_date"], ("start_date", "end_date"))
    entries = _rejected(spread_coarse(raw_time_entries(spark, root), ROW_KEY), "time_entries",
                        [c for c in ("client", "project", "name", "task", "date", "hours") if c in TIME_ENTRY_REQUIRED])
    rows = plans.unionByName(entries, allowMissingColumns=True).select(
        "sheet", "export_file", "row_no", "reasons", "client", "project", "role", "name", "task", "start_date", "end_date", "estimated_hours",
        "date", "hours", "note", "billable", "landed_at")
    return materialize(rows, "rejected_sheet_rows", "table", location)


def latest_allocations(rows: DataFrame) -> DataFrame:
    """For each allocation, its distinct rows in the latest landing that has it. All columns but the estimate tell allocations apart."""
    same = [c for c in ALLOCATION_COLUMNS if c != "estimated_hours"]
    landings = rows.groupBy(*same, "landed_at").agg(F.collect_set(F.struct("estimated_hours")).alias("estimates"))
    latest = landings.groupBy(*same).agg(F.max(F.struct("landed_at", F.array_sort("estimates").alias("estimates"))).alias("last"))
    return latest.select(*same, F.explode("last.estimates").alias("e"), "last.landed_at").select(*ALLOCATION_COLUMNS[:-1], "e.estimated_hours", "landed_at")


def merge_allocations(rows: DataFrame, place: str, table: str = "current_allocations") -> DataFrame:
    """Add cleaned rows with their ``landed_at`` to the table of current allocations at ``place`` and return the table.

    A changed estimate replaces the earlier one. Only the months in which new rows start
    are read and written, in one step. The order of landings, or landing rows again, changes nothing.
    """
    spark = rows.sparkSession
    rows = rows.select(*ALLOCATION_COLUMNS, "landed_at").checkpoint()
    month = F.date_format("start_date", "yyyy-MM")
    touched = {row[0] for row in rows.select(month).distinct().collect()}
    known = read_stored(spark, place, table, touched, rows.schema)
    publish(spark, place, [write_rows(latest_allocations(known.unionByName(rows)).withColumn("month", month), place, table, "month", touched)])
    return read_stored(spark, place, table, schema=rows.schema)


def upsert_allocations(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Current allocations of all exports: changed estimates replace earlier ones; stored at ``location``, by default a new place."""
    return merge_allocations(cleaned_allocations(spark, root, distinct=False), location or fresh_location(spark, "current-allocations"))


def warehouse_hours_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Rows and hours per client as landed, staged, taken once per role of the person, and in the fact.

    The steps show what repeated exports, people with several roles and entries that the fact
    merges do to a client's hours. Entries are summed per client and person before any lookup.
    """
    plans, staged = staged_allocations(spark, root), staged_time_entries(spark, root)
    clients = warehouse.dim_client(plans)

    def counted(rows: DataFrame, name: str, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"{name}_rows"), F.sum("hours").alias(f"{name}_hours"))

    roles = warehouse.dim_team_member(plans).where("team_member_name IS NOT NULL").groupBy(F.col("team_member_name").alias("name")).agg(F.count(F.lit(1)).alias("times"))
    times = F.coalesce("times", F.lit(1))
    people = counted(staged, "staged", "client", "name").join(roles, "name", "left").withColumns(
        {"role_rows": F.col("staged_rows") * times, "role_hours": F.col("staged_hours") * times})
    landed = counted(time_entry_landing(spark, root), "landed", "client")
    steps = landed.unionByName(people.drop("name", "times"), allowMissingColumns=True)
    keyed = steps.join(clients.withColumnRenamed("client_name", "client"), "client", "left").drop("client")
    fact = counted(warehouse.fact_project_activity(staged, plans, warehouse.dim_date(spark)), "fact", "client_id")
    columns = [f"{step}_{what}" for step in ("landed", "staged", "role", "fact") for what in ("rows", "hours")]
    sums = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [keyed, fact]).groupBy("client_id").agg(*(F.sum(c).alias(c) for c in columns))
    named = clients.where("client_id IS NOT NULL")
    return sums.where("landed_rows IS NOT NULL").join(named, "client_id", "left").select("client_id", "client_name", *columns)
