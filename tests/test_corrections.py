"""Rejected rows, current allocations, missing timesheets, exceptions and reconciled hours: laws on the odd tables and cases worked by hand."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from worklens.operators.cleaning import ALLOCATION_COLUMNS, clean_allocations, clean_time_entries
from worklens.plans import corrections, logs, planning
from worklens.plans.sheets import cleaned_allocations, raw_allocations, raw_time_entries, staged_allocations, staged_time_entries


def bag(df):
    return sorted(map(repr, df.collect()))


def test_rows_that_are_not_rejected_load_alike(spark, odd, scratch):
    rejected = corrections.rejected_sheet_rows(spark, odd, scratch)
    for sheet, raw, clean in (("allocations", raw_allocations, clean_allocations), ("time_entries", raw_time_entries, clean_time_entries)):
        rows, bad = raw(spark, odd), rejected.where(F.col("sheet") == sheet)
        kept = rows.join(bad.select("export_file", "row_no"), ["export_file", "row_no"], "left_anti")
        assert 0 < bad.count() == rows.count() - kept.count()
        assert bag(clean(kept.drop("row_no"))) == bag(clean(rows.drop("row_no")))
        # Each rejected row is really dropped.
        assert clean(rows.join(bad.select("export_file", "row_no").distinct(), ["export_file", "row_no"], "left_semi").drop("row_no")).count() == 0


def test_changed_estimates_replace_earlier_ones_in_any_order(spark, odd, scratch):
    rows = cleaned_allocations(spark, odd, distinct=False).select(*ALLOCATION_COLUMNS, "landed_at").checkpoint()
    latest = defaultdict(set)
    for row in sorted(rows.collect(), key=lambda r: r.landed_at):
        if {landed for _, landed in latest[row[:7]]} - {row.landed_at}:
            latest[row[:7]].clear()
        latest[row[:7]].add((row.estimated_hours, row.landed_at))
    want = sorted(repr((*key, *values)) for key, found in latest.items() for values in found)
    assert sorted(repr(tuple(r)) for r in corrections.upsert_allocations(spark, odd).collect()) == want
    for load in (1, 0, 1):
        stored = corrections.merge_allocations(rows.where(F.dayofmonth("landed_at") % 2 == load), scratch)
    assert sorted(repr(tuple(r)) for r in stored.collect()) == want


def test_missing_timesheets_equal_those_found_day_by_day(spark, odd):
    as_of = dt.date(2023, 9, 6)
    planned, logged = set(), {(r.name, r.date) for r in staged_time_entries(spark, odd).where("hours > 0").collect()}
    for row in staged_allocations(spark, odd).where("name IS NOT NULL").collect():
        day = row.start_date
        while day <= min(row.end_date, as_of - dt.timedelta(1)):
            planned |= {(row.name, day)} if day.weekday() < 5 else set()
            day += dt.timedelta(1)
    want = {}
    for name, day in sorted(planned - logged):
        before = day - dt.timedelta(3 if day.weekday() == 0 else 1)
        first = next((key for key, (last, _) in want.items() if key[0] == name and last == before), (name, day))
        want[first] = (day, want.get(first, (None, 0))[1] + 1)
    got = {(r.name, r.first_day): (r.last_day, r.missing_days) for r in planning.missing_timesheets(spark, odd, as_of).collect()}
    assert got == want and len(got) > 5


def test_traces_count_for_their_last_exception(spark, scratch):
    # Log lines made up for the test.
    lines = ["19/03/04 10:00:00 WARN a: x", "a.b.Outer: failed", "\tat a.b.C.d(C.java:1)", "Caused by: a.b.Root$1", "\tat a.b.C.e(C.java:2)", "", "a.b.Lost: no line before",
             "19/03/04 11:00:00 ERROR a: y", "a.b.Root$1: again", "19/03/04 12:00:00 INFO b: z", "Single: no package", "9a.b: no class", "19/13/04 12:00:00 INFO b: z", "a.b.Root$1"]
    spark.createDataFrame([("d/a.log", i, line) for i, line in enumerate(lines)] + [("d/a.out", 0, lines[0]), ("d/a.out", 1, lines[1])],
                          "path string, line_no long, value string").write.parquet(f"{scratch}/log_lines.parquet")
    spark.createDataFrame([("d/a.log", "app", "host")], "path string, app_id string, host string").write.parquet(f"{scratch}/log_files.parquet")
    got = sorted(tuple(r) for r in logs.log_exception_summary(spark, scratch).collect())
    assert got == [("a.b.Root$1", "a:", 2, 1, 1, dt.datetime(2019, 3, 4, 10), dt.datetime(2019, 3, 4, 11)), ("a.b.Root$1", "b:", 1, 1, 1, None, None)]


def test_hours_are_followed_from_landing_to_fact(spark, odd):
    rows = corrections.warehouse_hours_reconciliation(spark, odd).collect()
    assert len(rows) == len({r.client_id for r in rows}) > 1
    assert all(r.staged_rows <= min(r.landed_rows, r.role_rows) and r.fact_rows <= r.role_rows for r in rows)
    entries = staged_time_entries(spark, odd)
    assert sum(r.staged_rows for r in rows) == entries.count()
    roles = staged_allocations(spark, odd).where("name IS NOT NULL").select("name", "role").distinct()
    assert sum(r.role_rows for r in rows) == entries.join(roles, "name", "left").count()
