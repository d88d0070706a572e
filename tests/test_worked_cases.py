"""Hand-worked cases for cleaning, staging, dimensions, fact, checks, report,
calendar and log counts. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from worklens.operators import cleaning, logs, quality, reports, warehouse
from worklens.plans.warehouse import build_warehouse

ALLOCATION_HEADER = ["Client", "Project", "Role", "Name", "Task", " Start Date ", "End Date", "Estimated Hours"]
ALLOCATION_ROWS = [
    ("acme", "site", "designer", "ann o'neil", "ux/ui", "2023-07-03", "2023-07-24", "112"),
    ("acme", "site", "designer", "ann o'neil", "ux/ui", "2023-07-03", "2023-07-24", "112"),
    (" ACME ", "site", "designer", "ann o'neil", "ux/ui", "2023-07-03", "2023-07-24", "112"),
    ("acme", "site", "manager", "ann o'neil", "planning", "2023-07-10", "2023-09-04", "7.9"),
    ("acme", "site", "engineer", "bo li", "backend", "2023-07-03", "2023-07-03", None),
    ("beta", "site", "engineer", "bo li", "backend", "2023-08-01", "2023-08-31", "abc"),
    ("beta", "app", "engineer", "cy", "backend", "2023-08-02", "2023-08-01", "5"),
    ("beta", "app", "engineer", "cy", "backend", "soon", "2023-08-01", "5"),
]

TIME_ENTRY_HEADER = ["Client", "Project", "Name", "Task", "Date", "Hours", "Note", "Billable"]
TIME_ENTRY_ROWS = [
    ("acme", "site", "ann o'neil", "ux/ui", "2023-07-03", "60", "kick-off", "Yes"),
    ("ACME", "site", "ANN O'NEIL", "ux/ui", "2023-07-03", "60", "KICK-OFF", " yes "),
    ("acme", "site", "ann o'neil", "ux/ui", "2023-07-08", "40.5", None, "No"),
    ("acme", "site", "bo li", "backend", "2023-07-04", "50", 'said "ok", left', "maybe"),
    ("acme", "site", "bo li", "backend", "2023-07-04", "0", " ", "no"),
    ("zed", "other", "dee", "misc", "2023-10-01", "2", "x", "yes"),
    ("zed", "other", "eve", "misc", "2023-10-02", "2", "x", "yes"),
    ("acme", "site", "bo li", "backend", "2023-07-05", "1d", "api", "yes"),
    ("N/A", "site", "bo li", "backend", "2023-07-05", "3", "api", "yes"),
]


def sheet(spark, header, rows, export_file="ws/sheet.csv"):
    schema = ", ".join(f"`{h}` string" for h in header)
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("export_file", F.lit(export_file))


@pytest.fixture(scope="module")
def allocations(spark):
    return cleaning.clean_allocations(sheet(spark, ALLOCATION_HEADER, ALLOCATION_ROWS)).select(
        *cleaning.ALLOCATION_COLUMNS).cache()


@pytest.fixture(scope="module")
def entries(spark):
    return cleaning.clean_time_entries(sheet(spark, TIME_ENTRY_HEADER, TIME_ENTRY_ROWS)).select(
        *cleaning.TIME_ENTRY_COLUMNS).cache()


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_clean_allocations(allocations):
    d = dt.date
    assert rows(allocations, *cleaning.ALLOCATION_COLUMNS) == sorted([
        ("Acme", "Site", "Designer", "Ann O'Neil", "Ux/Ui", d(2023, 7, 3), d(2023, 7, 24), 112),
        ("Acme", "Site", "Designer", "Ann O'Neil", "Ux/Ui", d(2023, 7, 3), d(2023, 7, 24), 112),
        ("Acme", "Site", "Manager", "Ann O'Neil", "Planning", d(2023, 7, 10), d(2023, 9, 4), 7),
        ("Acme", "Site", "Engineer", "Bo Li", "Backend", d(2023, 7, 3), d(2023, 7, 3), 0),
        ("Beta", "Site", "Engineer", "Bo Li", "Backend", d(2023, 8, 1), d(2023, 8, 31), 0),
    ])
    assert warehouse.stage_allocations(allocations).count() == 4


def test_clean_time_entries(entries):
    got = {(r.name, r.date.isoformat(), r.hours): (r.note, r.billable) for r in entries.collect()}
    assert len(got) == entries.count() == 6
    assert got[("Ann O'Neil", "2023-07-03", 60.0)] == ("Kick-Off", True)
    assert got[("Ann O'Neil", "2023-07-08", 40.5)] == ("No Note", False)
    assert got[("Bo Li", "2023-07-04", 50.0)] == ('Said "Ok", Left', None)
    assert got[("Bo Li", "2023-07-04", 0.0)] == ("", False)
    assert entries.agg(F.sum("hours")).first()[0] == 154.5


def test_optional_columns_are_skipped(spark):
    raw = sheet(spark, TIME_ENTRY_HEADER[:6], [r[:6] for r in TIME_ENTRY_ROWS])
    cleaned = cleaning.clean_time_entries(raw)
    assert "note" not in cleaned.columns and "billable" not in cleaned.columns
    assert cleaned.count() == 6


def test_missing_required_column_is_an_error(spark):
    raw = sheet(spark, TIME_ENTRY_HEADER[:5], [r[:5] for r in TIME_ENTRY_ROWS])
    with pytest.raises(ValueError):
        cleaning.clean_time_entries(raw)


def test_duplicates_collapse_only_within_a_file(spark):
    two_files = sheet(spark, TIME_ENTRY_HEADER, TIME_ENTRY_ROWS[:1], "a.csv").unionByName(
        sheet(spark, TIME_ENTRY_HEADER, TIME_ENTRY_ROWS[:2], "b.csv"))
    assert cleaning.clean_time_entries(two_files).count() == 2


def test_dimensions(allocations):
    staged = warehouse.stage_allocations(allocations)
    assert warehouse.dim_client(staged).count() == 2
    assert warehouse.dim_role(staged).count() == 3
    assert warehouse.dim_task(staged).count() == 3
    members = warehouse.dim_team_member(staged)
    assert members.count() == 3 and members.select("team_member_id").distinct().count() == 2
    projects = warehouse.dim_project(staged)
    assert projects.count() == 2 and projects.select("project_id").distinct().count() == 1
    acme = projects.where(F.col("client_id") == F.md5(F.lit("Acme"))).first()
    assert (acme.project_start_date, acme.project_end_date) == (dt.date(2023, 7, 3), dt.date(2023, 9, 4))


def test_calendar(spark):
    cal = warehouse.dim_date(spark)
    assert cal.count() == 64 and cal.where("is_weekend").count() == 18
    first = cal.orderBy("date").first()
    assert first.date_id == "ee6629873dfc27b902de2fc63085004f"
    assert (first.weekday_iso, first.quarter, first.weekday_name, first.month_name) == (1, 3, "Monday   ", "July     ")
    with pytest.raises(ValueError):
        warehouse.date_spine(spark, "2023-09-04", "2023-07-03")


def test_fact_fans_out_and_merges(spark, entries, allocations):
    fact = warehouse.fact_project_activity(warehouse.stage_time_entries(entries), warehouse.stage_allocations(allocations),
                                           warehouse.dim_date(spark))
    assert fact.count() == 7
    assert fact.select("activity_id").distinct().count() == 6
    assert fact.agg(F.sum("hours")).first()[0] == 253
    assert fact.where(F.col("billable").isNull()).count() == 0


def test_checks_flag_only_billable(entries, allocations):
    report = quality.warehouse_checks(warehouse.stage_time_entries(entries), warehouse.stage_allocations(allocations))
    failed = [(r.table_name, r.column_name, r.check_name, r.failures) for r in report.where("status = 'fail'").collect()]
    assert report.count() == 14
    assert failed == [("stage_time_entries", "billable", "not_null", 1)]


def test_expression_checks_treat_null_as_pass(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 2), dt.date(2023, 1, 1), -1), (None, None, None)],
                               "start_date date, end_date date, estimated_hours bigint")
    report = {r.check_name: r.failures for r in quality.run_checks(df, "t", quality.ALLOCATION_EXPRESSION_CHECKS).collect()}
    assert report == {"start_date <= end_date": 1, "estimated_hours >= 0": 1}


def test_build_skips_the_fact_when_a_check_fails(spark, entries, allocations, scratch):
    status = {r.table_name: (r.status, r.row_count) for r in
              build_warehouse(spark, None, location=scratch, entries=entries, allocations=allocations).collect()}
    assert status["fact_project_activity"] == ("skipped", None)
    assert status["dim_date"] == ("built", 64)
    assert status["dim_client"] == ("built", 2)


def test_hours_report(entries, allocations):
    report = reports.hours_report(entries, allocations)
    assert [tuple(r) for r in report.collect()] == [("Ann O'Neil", "Designer", 201.0, 448),
                                                    ("Ann O'Neil", "Manager", 100.5, 14)]
    latest = reports.hours_report(entries, allocations, latest_date=True)
    assert {r.latest_date for r in latest.collect()} == {dt.date(2023, 7, 8)}
    by_date = reports.hours_report(entries, allocations, by_date=True)
    assert [tuple(r) for r in by_date.collect()] == [("Ann O'Neil", "Designer", dt.date(2023, 7, 3), 120.0, 224)]


def test_report_equals_the_plain_join(entries, allocations):
    plain = (entries.where("hours > 0").join(allocations, "name")
             .groupBy("name", "role").agg(F.sum("hours").alias("t"), F.sum("estimated_hours").alias("a")))
    fast = reports.hours_report(entries, allocations, min_hours=-1)
    assert rows(fast, "name", "role", "total_tracked_hours", "total_allocated_hours") == rows(plain, "name", "role", "t", "a")


# Made-up log lines for the test.
LOG_LINES = [
    "17/06/09 20:10:40 INFO storage.BlockManager: Found block a",
    "17/06/10 20:59:59 WARN storage.BlockManager: Lost block b",
    "prefix 17/06/09 21:00:00 ERROR executor.Executor: boom",
    "    at org.example.Foo.bar(Foo.java:1)",
    "17/06/09 21:00:01 info executor.Executor: lowercase level",
    "17/06/09 21:00:02 INFO executor.Executor:",
    "17/13/45 03:00:00 INFO util.Utils: impossible date",
]


def test_log_counts(spark):
    lines = spark.createDataFrame([(v,) for v in LOG_LINES], "value string")
    counts = logs.log_counts(logs.parse_logs(lines))
    assert rows(counts, "component", "hour", "log_count") == sorted(
        [("storage.BlockManager:", 20, 2), ("executor.Executor:", 21, 1), ("util.Utils:", None, 1)],
        key=lambda r: (r[0], r[1] is not None, r[1] or 0))
    assert logs.malformed_lines(lines).count() == 3


def test_loading_twice_leaves_staging_unchanged(spark, small, scratch):
    from worklens.plans import sheets

    once = sheets.load_time_entries(spark, small, f"{scratch}/landing")
    rows_once = once.count()
    staged_once = sorted(map(repr, warehouse.stage_time_entries(once).collect()))
    twice = sheets.load_time_entries(spark, small, f"{scratch}/landing")
    assert twice.count() == 2 * rows_once
    assert sorted(map(repr, warehouse.stage_time_entries(twice).collect())) == staged_once


def test_preview_and_matching_lines(spark):
    from worklens.operators.reports import preview

    df = spark.range(50).selectExpr("id", "50 - id AS score")
    assert preview(df, 5).count() == 5
    assert [r.id for r in preview(df, 3, ["score"]).collect()] == [49, 48, 47]
    assert preview(df.where("id < 2"), 5).count() == 2
    lines = spark.createDataFrame([(v,) for v in LOG_LINES], "value string")
    assert logs.matching_lines(lines).count() == 4
