"""Sheet files as they really arrive: late, reordered, oddly named, with very long headers."""

from __future__ import annotations

import os
import time
from pathlib import Path

import pytest

from worklens.sources.logs import read_logs
from worklens.sources.sheets import read_sheet, read_sheets_by_name, sheet_headers
from worklens.streaming.ingest import ingest_new

HEADER = ["Client", "Project", "Role", "Name", "Task", "Start Date", "End Date", "Estimated Hours"]


def _local(folder: str) -> Path:
    return Path(folder.removeprefix("file:"))


def _land(folder: str, name: str, columns: list[str], age_days: float = 0, **cells: str) -> None:
    """One allocation file with one row, made up for the test."""
    row = {"Client": "acme", "Project": "apollo", "Role": "dev", "Name": "ann", "Task": "plan", "Start Date": "2023-07-03",
           "End Date": "2023-07-04", "Estimated Hours": "8"} | {k.replace("_", " "): v for k, v in cells.items()}
    path = _local(folder) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(",".join(columns) + "\n" + ",".join(row.get(c, "") for c in columns) + "\n")
    stamp = time.time() - age_days * 86400
    os.utime(path, (stamp, stamp))


@pytest.fixture()
def ingest(spark, scratch):
    def run(checkpoint: str = "a"):
        landed = ingest_new(spark, f"{scratch}/in", "allocations", f"{scratch}/landing", f"{scratch}/{checkpoint}")
        return sorted((r.client, r.project, r.name, r.estimated_hours) for r in landed.collect())

    return run


def test_a_file_older_than_those_loaded_is_still_loaded(ingest, scratch):
    _land(f"{scratch}/in", "new.csv", HEADER, Name="ann")
    assert [r[2] for r in ingest()] == ["Ann"]
    _land(f"{scratch}/in", "late.csv", HEADER, age_days=30, Name="bob")
    assert [r[2] for r in ingest()] == ["Ann", "Bob"]
    assert [r[2] for r in ingest()] == ["Ann", "Bob"]


def test_values_follow_each_files_own_header(ingest, scratch):
    _land(f"{scratch}/in", "a.csv", HEADER)
    _land(f"{scratch}/in", "b c+é%.csv", ["Unknown", *HEADER[::-1]], Name="bob")
    assert ingest() == [("Acme", "Apollo", "Ann", 8), ("Acme", "Apollo", "Bob", 8)]


def test_columns_are_found_once_per_file_not_per_row(spark, scratch):
    _land(scratch, "a.csv", HEADER[::-1])
    rows = read_sheets_by_name(spark, [f"{scratch}/a.csv"], scratch, ["name", "missing", "client"])
    assert [tuple(r) for r in rows.collect()] == [("a.csv", "ann", None, "acme")]
    assert "array_position" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_a_new_checkpoint_keeps_rows_landed_before(ingest, scratch):
    _land(f"{scratch}/in", "a.csv", HEADER)
    assert len(ingest("a")) == 1
    assert len(ingest("b")) == 2


def test_header_records_are_read_whole(spark, scratch):
    columns = [f"column {i}" for i in range(9000)]
    _land(scratch, "wide.csv", columns)
    assert sheet_headers(spark, scratch).first().header == [c.replace(" ", "_") for c in columns]


def test_paths_come_back_as_they_are_named(spark, scratch):
    _land(scratch, "my app é/a+b 100%.csv", HEADER)
    assert read_sheet(spark, scratch).first().export_file == "my app é/a+b 100%.csv"
    log = _local(scratch) / "my app é" / "a b.log"
    log.write_text("line\n")
    assert read_logs(spark, scratch).first().path == "my app é/a b.log"
