"""A warehouse refreshed load by load equals one built from all rows."""

from __future__ import annotations

import datetime as dt

import pytest

from worklens.operators.cleaning import ALLOCATION_COLUMNS, TIME_ENTRY_COLUMNS
from worklens.plans.refresh import DIMENSIONS, FACT, loaded, refresh_warehouse
from worklens.plans.sheets import cleaned_allocations, cleaned_time_entries
from worklens.plans.warehouse import build_warehouse
from worklens.sources.versions import parts_of, read_stored

ENTRY = "client string, project string, name string, task string, date date, hours double, note string, billable boolean"
PLAN = "client string, project string, role string, name string, task string, start_date date, end_date date, estimated_hours long"


def held(spark, place):
    return {name: sorted(map(repr, read_stored(spark, place, name).collect())) for name in ("dim_date", *DIMENSIONS, FACT)}


def test_loads_in_turn_equal_a_full_build(spark, odd, scratch):
    entries = cleaned_time_entries(spark, odd, distinct=False).dropna(subset=[c for c in TIME_ENTRY_COLUMNS if c != "note" and c != "task"]).checkpoint()
    plans = cleaned_allocations(spark, odd, distinct=False).dropna(subset=[c for c in ALLOCATION_COLUMNS if c != "task"]).checkpoint()
    report = None
    for load in (2, 0, 1):  # sheets may land in any order
        some = [rows.where(f"pmod(crc32(encode(export_file, 'UTF-8')), 3) = {load}") for rows in (entries, plans)]
        report = refresh_warehouse(spark, f"{scratch}/parts", *some, {f"e{load}"}, {f"a{load}"})
    full = build_warehouse(spark, None, f"{scratch}/full", entries=entries.select(*TIME_ENTRY_COLUMNS), allocations=plans.select(*ALLOCATION_COLUMNS))
    assert held(spark, f"{scratch}/parts") == held(spark, f"{scratch}/full")
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, full.collect()))
    assert loaded(spark, f"{scratch}/parts") == {"e0", "e1", "e2", "a0", "a1", "a2"}


def day(month, number):
    return dt.date(2023, month, number)


def folders(spark, place, table):
    return {name: read_stored(spark, place, table, {name}).inputFiles() for name in parts_of(spark, place, table)}


def test_only_touched_parts_are_written(spark, scratch):
    def refresh(entries, plans):
        return {r.table_name: r.row_count for r in refresh_warehouse(
            spark, scratch, spark.createDataFrame(entries, ENTRY), spark.createDataFrame(plans, PLAN)).collect()}

    july, august = ("C", "P", "Ann", "T", day(7, 4), 1.0, None, True), ("New", "P", "Bob", "T", day(8, 4), 1.0, None, True)
    plan = ("C", "P", "Dev", "Ann", "T", day(7, 3), day(7, 9), 5)
    assert refresh([july, august], [plan])[FACT] == 2
    before = folders(spark, scratch, FACT)
    # A new row in August leaves July as it is.
    assert refresh([(*august[:5], 2.0, None, True)], [])[FACT] == 3
    after = folders(spark, scratch, FACT)
    assert after["2023-07"] == before["2023-07"] and after["2023-08"] != before["2023-08"]
    # A client planned for the first time gives the older entries in August their key.
    refresh([], [("New", *plan[1:])])
    assert folders(spark, scratch, FACT)["2023-07"] == before["2023-07"]
    assert read_stored(spark, scratch, FACT, {"2023-08"}).where("client_id IS NULL").count() == 0
    # A second role doubles Ann's entries; nothing new changes nothing.
    assert refresh([], [(*plan[:2], "Lead", *plan[3:])])[FACT] == 4
    last = held(spark, scratch)
    assert refresh([], [])[FACT] == 4 and held(spark, scratch) == last


def test_rows_that_fail_their_checks_stay_out(spark, scratch):
    plan = ("C", "P", "Dev", "Ann", "T", day(7, 3), day(7, 9), 5)
    good, bad = ("D", "P", "Ann", "T", day(7, 4), 1.0, None, True), ("C", "P", "Ann", "T", day(7, 4), None, None, True)

    def refresh(entries, plans):
        return {r.table_name: (r.status, r.row_count) for r in refresh_warehouse(
            spark, scratch, spark.createDataFrame(entries, ENTRY), spark.createDataFrame(plans, PLAN), {"e"}, {"a"}).collect()}

    refresh([good], [plan])
    got = refresh([bad], [("D", *plan[1:])])
    assert got[FACT] == ("skipped", None) and got["dim_client"] == ("built", 2)
    assert read_stored(spark, scratch, FACT).where("client_id IS NULL").count() == 1
    # The next refresh also brings what the skipped one left.
    assert refresh([], [])[FACT] == ("built", 1)
    assert read_stored(spark, scratch, FACT).where("client_id IS NULL").count() == 0
    assert refresh([], [(None, *plan[1:])])["dim_client"] == ("skipped", None)
    with pytest.raises(ValueError, match="calendar"):
        refresh_warehouse(spark, scratch, spark.createDataFrame([], ENTRY), spark.createDataFrame([], PLAN), start="2024-01-01", end="2024-01-02")
