"""File and database sources, and incremental jobs across restarts.

Every file here is written by the test; the sheet rows are made up.
"""

from __future__ import annotations

import csv
import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from worklens.operators import cleaning
from worklens.operators.logs import log_counts, parse_logs
from worklens.sources.logs import read_logs
from worklens.sources.sheets import read_sheet
from worklens.sources.versions import read_stored
from worklens.streaming.ingest import ingest_new
from worklens.streaming.logs import running_log_counts


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def write_csv(root: str, name: str, header, rows, mtime: float | None = None) -> None:
    path = os.path.join(local(root), name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        writer = csv.writer(fh, lineterminator="\n")
        writer.writerow(header)
        writer.writerows(rows)
    if mtime is not None:
        os.utime(path, (mtime, mtime))


ENTRY_HEADER = ["Client", "Project", "Name", "Task", "Date", "Hours", "Note", "Billable"]


def test_read_sheet_keeps_text_and_nulls_tokens(spark, scratch):
    write_csv(scratch, "ws1/a.csv", ["Client", " Start Date ", "Note"],
              [["acme ", "2023-07-03", 'said "ok", left\nsecond line'], ["N/A", "", "  "], ["", "x", "NULL"]])
    write_csv(scratch, "ws1/sub/b.csv", ["Client", "Start Date", "Note"], [["beta", "soon", "\tпривет, мир"]])
    write_csv(scratch, "ws1/ignored.txt", ["x"], [["y"]])
    def key(row):
        return tuple("" if v is None else v for v in row)

    got = sorted((tuple(r) for r in read_sheet(spark, scratch).collect()), key=key)
    assert got == sorted([
        ("ws1/a.csv", "acme ", "2023-07-03", 'said "ok", left\nsecond line'),
        ("ws1/a.csv", None, None, "  "),
        ("ws1/a.csv", None, "x", None),
        ("ws1/sub/b.csv", "beta", "soon", "\tпривет, мир"),
    ], key=key)
    assert read_sheet(spark, scratch).columns == ["export_file", "client", "start_date", "note"]


def test_read_sheet_rejects_reordered_headers(spark, scratch):
    write_csv(scratch, "a.csv", ["Client", "Project"], [["x", "y"]])
    write_csv(scratch, "b.csv", ["Project", "Client"], [["y", "x"]])
    with pytest.raises(ValueError, match="order their headers differently"):
        read_sheet(spark, scratch)


def test_read_logs_descends_and_filters_names(spark, scratch):
    base = local(scratch)
    files = {"driver.log": ["a", "", "b"], "app/c1.log": ["c"], "app/att_1/c2.log": ["d", "e"],
             "app/c1.log.1": ["rotated"], "app/c3.out": ["out"]}
    for name, lines in files.items():
        os.makedirs(os.path.dirname(os.path.join(base, name)) or base, exist_ok=True)
        with open(os.path.join(base, name), "w") as fh:
            fh.write("".join(line + "\n" for line in lines))
    got = sorted(tuple(r) for r in read_logs(spark, scratch).collect())
    assert got == sorted([("driver.log", "a"), ("driver.log", ""), ("driver.log", "b"), ("app/c1.log", "c"),
                          ("app/att_1/c2.log", "d"), ("app/att_1/c2.log", "e")])


ALLOC_ROWS = [["acme", "site", "ann", "ux", "2023-07-03", "1.5", "n", "Yes"],
              ["acme", "site", "ann", "ux", "2023-07-03", "1.5", "n", "Yes"],
              ["acme", "site", "bo", "ux", "bad", "2", "n", "no"]]


def test_incremental_ingest_resumes_and_never_repeats(spark, scratch):
    source, landing, checkpoint = f"{scratch}/in", f"{scratch}/landing", f"{scratch}/checkpoint"
    now = time.time()
    write_csv(source, "t/2023-01-02.csv", ENTRY_HEADER, ALLOC_ROWS, now - 300)
    first = ingest_new(spark, source, "time_entries", landing, checkpoint)
    assert first.count() == 1
    write_csv(source, "t/2023-01-09.csv", ENTRY_HEADER, ALLOC_ROWS[:1] + [["beta", "app", "cy", "qa", "2023-01-05",
                                                                           "3", "", ""]], now - 200)
    second = ingest_new(spark, source, "time_entries", landing, checkpoint)
    assert second.count() == 3
    again = ingest_new(spark, source, "time_entries", landing, checkpoint)
    assert again.count() == 3

    def raw_rows(name, rows):
        return [(name, *r) for r in rows]
    raw = spark.createDataFrame(
        raw_rows("t/2023-01-02.csv", ALLOC_ROWS) + raw_rows("t/2023-01-09.csv", ALLOC_ROWS[:1] + [[
            "beta", "app", "cy", "qa", "2023-01-05", "3", "", ""]]),
        "export_file string, " + ", ".join(f"`{h}` string" for h in ENTRY_HEADER))
    raw = raw.withColumns({h: F.when(F.col(h) != "", F.col(h)) for h in ENTRY_HEADER})
    batch = cleaning.clean_time_entries(raw).select(*cleaning.TIME_ENTRY_COLUMNS)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, batch.collect()))


# Made-up log lines for the test.
LOGS_A = ["19/04/10 16:05:01 INFO a.B: x", "19/04/10 17:05:01 INFO a.B: y", "\tat trace"]
LOGS_B = ["19/04/10 16:59:59 WARN c.D: z", "19/13/10 16:59:59 WARN c.D: bad date"]


def test_a_new_checkpoint_counts_all_files_again(spark, scratch):
    os.makedirs(f"{local(scratch)}/logs")
    assert running_log_counts(spark, f"{scratch}/logs", f"{scratch}/counts", f"{scratch}/first").count() == 0
    for name in ("a", "b"):  # two batches under the first checkpoint, one under the second
        with open(f"{local(scratch)}/logs/{name}.log", "w") as fh:
            fh.write("19/03/04 10:00:00 INFO a: x\n")
        got = running_log_counts(spark, f"{scratch}/logs", f"{scratch}/counts", f"{scratch}/first").collect()
    again = running_log_counts(spark, f"{scratch}/logs", f"{scratch}/counts", f"{scratch}/second").collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in again] == [("a:", 10, 2)]


def test_running_log_counts_equal_batch_counts(spark, scratch):
    source, published, checkpoint = f"{scratch}/logs", f"{scratch}/counts", f"{scratch}/checkpoint"
    base = local(source)
    os.makedirs(f"{base}/app", exist_ok=True)
    with open(f"{base}/app/a.log", "w") as fh:
        fh.write("\n".join(LOGS_A) + "\n")
    running_log_counts(spark, source, published, checkpoint)
    with open(f"{base}/b.log", "w") as fh:
        fh.write("\n".join(LOGS_B) + "\n")
    with open(f"{base}/skip.out", "w") as fh:
        fh.write(LOGS_A[0] + "\n")
    streamed = running_log_counts(spark, source, published, checkpoint)
    lines = spark.createDataFrame([(v,) for v in LOGS_A + LOGS_B], "value string")
    batch = log_counts(parse_logs(lines))
    assert sorted(map(repr, streamed.collect())) == sorted(map(repr, batch.collect()))


def test_load_sheet_files_equals_cleaning_the_rows(spark, scratch):
    from worklens.plans.sheets import load_sheet_files

    write_csv(f"{scratch}/in", "t/a.csv", ENTRY_HEADER, ALLOC_ROWS)
    loaded = load_sheet_files(spark, f"{scratch}/in", "time_entries", f"{scratch}/landing")
    assert loaded.count() == 1
    again = load_sheet_files(spark, f"{scratch}/in", "time_entries", f"{scratch}/landing")
    assert again.count() == 2


def test_header_paths_agree(spark, scratch):
    from worklens.sources.sheets import _headers_by_scan, sheet_headers

    write_csv(scratch, "a.csv", ["Client", " Start Date ", "Note"], [["x", "y", "z\nw"]])
    write_csv(scratch, "d/b.csv", ["\"Odd, Header\"", "Start Date", "Note"], [["1", "2", "3"]])
    fast = sorted((r.path, tuple(r.header)) for r in sheet_headers(spark, scratch).collect())
    scan = sorted((r.path, tuple(r.header)) for r in _headers_by_scan(spark, scratch, "*.csv", True).collect())
    assert fast == scan
    assert fast[0][1] == ("client", "start_date", "note")


def _write_log(base: str, name: str, lines, mtime: float) -> None:
    path = os.path.join(base, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("".join(line + "\n" for line in lines))
    os.utime(path, (mtime, mtime))


def test_watermarked_windows_drop_late_lines(spark, scratch):
    from worklens.streaming.logs import watermarked_window_counts

    base = local(f"{scratch}/logs")
    now = time.time()
    # Made-up log lines for the test, arriving in three files.
    _write_log(base, "a.log", ["19/04/10 10:05:00 INFO a.B: x", "19/04/10 11:10:00 INFO a.B: y"], now - 300)
    _write_log(base, "b.log", ["19/04/10 15:00:00 INFO a.B: z"], now - 200)
    _write_log(base, "c.log", ["19/04/10 10:30:00 INFO a.B: late", "19/04/10 16:30:00 INFO a.B: w"], now - 100)
    _write_log(base, "d.log", ["19/04/10 10:45:00 INFO a.B: after the window closed"], now - 50)
    out = watermarked_window_counts(spark, f"{scratch}/logs", f"{scratch}/sink", f"{scratch}/checkpoint",
                                    lateness="2 hours", max_files_per_trigger=1)
    got = sorted((r.window_start.hour, r.log_count) for r in out.collect())
    # The 10:30 line arrives in the batch that moves the watermark past its
    # window and is still counted; the 10:45 line arrives after the window was
    # finalized and is dropped. Windows after 14:30 are still open.
    assert got == [(10, 2), (11, 1)]


def test_replayed_batch_replaces_its_own_rows(spark, scratch):
    from worklens.streaming.ingest import SHEETS, _writer

    write_csv(f"{scratch}/in", "a.csv", ENTRY_HEADER, [["acme", "site", "ann", "ux", "2023-07-04", "2", "n", "Yes"]], time.time())
    spark.createDataFrame([('{"id":"x"}',)], "value string").coalesce(1).write.text(f"{scratch}/checkpoint/metadata")
    batch = spark.read.format("binaryFile").load(f"{scratch}/in").select("path")
    write = _writer(spark, f"{scratch}/in", *SHEETS["time_entries"], f"{scratch}/landing", f"{scratch}/checkpoint")
    write(batch, 7)
    write(batch, 7)
    assert spark.read.parquet(f"{scratch}/landing").count() == 1


def test_daily_refresh_is_stable_on_rerun(spark, scratch):
    from worklens.streaming.refresh import daily_sheet_refresh

    now = time.time()
    alloc_header = ["Client", "Project", "Role", "Name", "Task", "Start Date", "End Date", "Estimated Hours"]
    write_csv(f"{scratch}/alloc", "a/2023-07-03.csv", alloc_header,
              [["acme", "site", "dev", "ann", "ux", "2023-07-03", "2023-07-20", "10"]], now - 100)
    write_csv(f"{scratch}/entries", "t/2023-07-10.csv", ENTRY_HEADER,
              [["acme", "site", "ann", "ux", "2023-07-04", "2", "n", "Yes"]], now - 100)
    args = (f"{scratch}/alloc", f"{scratch}/entries", f"{scratch}/state", f"{scratch}/warehouse")
    first = sorted(tuple(r) for r in daily_sheet_refresh(spark, *args).collect())
    second = sorted(tuple(r) for r in daily_sheet_refresh(spark, *args).collect())
    assert first == second
    assert ("fact_project_activity", "built", 1) in first


def test_read_sheet_without_multiline_matches(spark, scratch):
    rows = [[f"client {i}", f"2023-07-{1 + i % 28:02d}", f" note {i} "] for i in range(200)]
    write_csv(scratch, "big/a.csv", ["Client", "Start Date", "Note"], rows)
    write_csv(scratch, "big/b.csv", ["Client", "Start Date", "Note"], rows[:7])
    lines = sorted(map(repr, read_sheet(spark, scratch, multi_line=False).collect()))
    whole = sorted(map(repr, read_sheet(spark, scratch, multi_line=True).collect()))
    assert lines == whole and len(lines) == 207


def test_read_logs_splits_on_line_feeds_only(spark, scratch):
    base = local(scratch)
    os.makedirs(base, exist_ok=True)
    with open(os.path.join(base, "cr.log"), "w", newline="") as fh:
        fh.write("a\rb\nc\n")
    assert sorted(r.value for r in read_logs(spark, scratch).collect()) == ["a\rb", "c"]


def test_table_helpers(spark, scratch):
    from worklens.session import fresh_table_name
    from worklens.sources.tables import append_table, materialize, read_table

    df = spark.createDataFrame([(1, "a"), (2, None)], "id long, v string")
    name = fresh_table_name("landing")
    append_table(df, name, path=f"{scratch}/landing")
    assert append_table(df, name, path=f"{scratch}/landing").count() == 4
    assert read_table(spark, name).count() == 4
    view = materialize(df, fresh_table_name("view"), "view")
    assert view.count() == 2
    first = materialize(df, "dim", place=scratch)
    assert materialize(df.where("id = 1"), "dim", place=scratch).count() == 1
    assert read_stored(spark, scratch, "dim").count() == spark.table("dim").count() == 1
    assert first.count() == 2  # a reader of the old version keeps it


def test_versions_change_whole_tables_and_parts_in_one_step(spark, scratch):
    from worklens.sources.versions import parts_of, publish, write_rows

    def rows(*values):
        return spark.createDataFrame(values, "id int, month string")

    publish(spark, scratch, [write_rows(rows((1, "a"), (2, "b"), (3, "b")), scratch, "t", "month")])
    change = [write_rows(rows((4, "b")), scratch, "t", "month", {"a", "b"}), write_rows(rows((5, "c")), scratch, "u")]
    assert {r.id for r in read_stored(spark, scratch, "t").collect()} == {1, 2, 3} and not parts_of(spark, scratch, "u")
    publish(spark, scratch, change)
    assert [r.id for r in read_stored(spark, scratch, "t").collect()] == [4] and parts_of(spark, scratch, "t") == {"b"}
    assert read_stored(spark, scratch, "t", {"a"}).count() == 0 and read_stored(spark, scratch, "u").count() == 1
    with pytest.raises(LookupError):
        read_stored(spark, scratch, "v")


def test_read_sheet_quoted_empty_field_is_null(spark, scratch):
    base = local(scratch)
    os.makedirs(base, exist_ok=True)
    with open(os.path.join(base, "q.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write('Client,Note\n"",""\n"x",\n')
    got = {(r.client, r.note) for r in read_sheet(spark, scratch).collect()}
    assert got == {(None, None), ("x", None)}
