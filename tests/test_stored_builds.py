"""Builds that store several tables, and how those change from export to export, worked by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from worklens.operators.warehouse import dim_project_history, row_changes
from worklens.plans import logs, warehouse

FIRST, SECOND, THIRD = (dt.datetime(2023, 7, day, 6) for day in (1, 2, 3))


def test_every_log_line_lands_in_one_table(spark, scratch):
    lines = ["19/03/04 10:00:00 INFO a: x", "19/03/04 10:00:00 INFO a: x", "19/03/05 10:00:00 INFO a: x", "19/13/45 10:00:00 INFO a: x", "", "  at trace"]
    spark.createDataFrame([("d/a.log", i, line) for i, line in enumerate(lines)] + [("d/a.out", 0, "skipped")],
                          "path string, line_no long, value string").write.parquet(f"{scratch}/log_lines.parquet")
    expected = {("parsed_lines", dt.date(2019, 3, 4), 2), ("parsed_lines", dt.date(2019, 3, 5), 1), ("undated_lines", None, 1), ("rejected_lines", None, 2)}
    for _ in range(2):  # the second build replaces the first
        assert {tuple(r) for r in logs.build_log_tables(spark, scratch, f"{scratch}/tables").collect()} == expected
    assert {r.value for r in spark.table("rejected_lines").collect()} == {"", "  at trace"}
    assert [(r.line_no, r.ts, r.component) for r in spark.table("undated_lines").collect()] == [(3, None, "a:")]


def test_project_history_has_a_row_for_each_change_of_dates(spark):
    def day(n):
        return dt.date(2023, 8, n)

    rows = [("P", "C", day(5), day(9), FIRST), ("P", "C", day(6), day(7), SECOND), ("P", "C", day(4), day(6), THIRD), ("P", "C", day(8), day(8), THIRD),
            ("P", None, day(5), day(9), SECOND), (None, None, day(1), day(2), THIRD)]
    landed = spark.createDataFrame(rows, "project string, client string, start_date date, end_date date, landed_at timestamp")
    got = {(r.project_name, r.client_id is None, r.project_start_date, r.project_end_date, r.valid_from, r.valid_to)
           for r in dim_project_history(landed).collect()}
    assert got == {("P", False, day(5), day(9), FIRST, THIRD), ("P", False, day(4), day(9), THIRD, None), ("P", True, day(5), day(9), SECOND, None),
                   (None, True, day(1), day(2), THIRD, None)}


@pytest.mark.parametrize(("before", "after", "expected"), [
    ([(1, None), (1, None), (2, "b")], [(1, None), (2, "c")], (3, 2, 1, 2)), ([], [(1, "a")], (0, 1, 1, 0)), ([], [], (0, 0, 0, 0))])
def test_row_changes_count_repeats_and_nulls(spark, before, after, expected):
    assert tuple(row_changes(*[spark.createDataFrame(rows, "a int, b string") for rows in (before, after)]).first()) == expected


def test_refresh_counts_what_the_latest_exports_change(spark, scratch):
    plan = "export_file string, row_no long, client string, project string, role string, name string, task string, start_date string, " \
           "end_date string, estimated_hours string, landed_at timestamp"
    work = "export_file string, row_no long, client string, project string, name string, task string, date string, hours string, note string, " \
           "billable string, landed_at timestamp"
    old, new = ("acme", "apollo", "dev", "ann", "plan"), ("acme", "apollo", "lead", "ann", "plan")
    spark.createDataFrame([("a", 0, *old, "2023-07-03", "2023-07-10", "9", FIRST), ("b", 0, *new, "2023-07-03", "2023-07-12", "9", SECOND),
                           ("b", 1, *old, "2023-07-03", "2023-07-10", "9", SECOND)], plan).write.parquet(f"{scratch}/allocation_rows.parquet")
    entry = ("acme", "apollo", "ann", "plan", "2023-07-04")
    spark.createDataFrame([("a", 0, *entry, "2", None, "Yes", FIRST), ("b", 0, *entry, "2", None, "Yes", THIRD),
                           ("b", 1, *entry, "3", None, "Yes", THIRD)], work).write.parquet(f"{scratch}/time_entry_rows.parquet")
    got = {r[0]: tuple(r)[1:] for r in warehouse.warehouse_refresh_changes(spark, scratch).collect()}
    # The end date of the project moves; Ann's second role doubles her entries in the fact.
    assert got == {"dim_date": (64, 64, 0, 0), "dim_client": (1, 1, 0, 0), "dim_role": (1, 2, 1, 0), "dim_task": (1, 1, 0, 0),
                   "dim_project": (1, 1, 1, 1), "dim_team_member": (1, 2, 1, 0), "fact_project_activity": (1, 4, 3, 0)}
    assert spark.table("fact_project_activity").count() == 4
