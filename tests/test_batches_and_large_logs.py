"""Jobs whose cost must not follow the number of files or the size of a task's lines."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from worklens.plans import logs
from worklens.sources import sheets
from worklens.sources.tables import stored
from worklens.streaming.logs import running_log_counts, small_state


def test_many_log_files_arrive_in_few_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(sheets, "BATCH_FILES", 2)
    monkeypatch.setattr(sheets, "MOST_BATCHES", 3)
    folder = scratch.removeprefix("file:")
    os.makedirs(f"{folder}/in")
    for i in range(31):  # made-up log lines
        with open(f"{folder}/in/{i}.log", "w") as file:
            file.write("19/03/04 10:00:00 INFO a: x\n")
    counts = running_log_counts(spark, f"{scratch}/in", f"{scratch}/counts", f"{scratch}/checkpoint")
    assert [tuple(r) for r in counts.collect()] == [("a:", 10, 31)]
    assert len([name for name in os.listdir(f"{folder}/checkpoint/commits") if name.isdigit()]) <= 3


def test_a_cells_place_is_found_once_for_all_later_expressions(spark, scratch):
    folder = scratch.removeprefix("file:")
    os.makedirs(folder)
    with open(f"{folder}/a.csv", "w") as file:
        file.write("Note,Client\nn,acme\n")
    rows = sheets.read_sheets_by_name(spark, [f"file:{folder}/a.csv"], scratch, ["client", "note"])
    used = rows.where("client <> 'x'").select(F.concat("client", "client", "client").alias("c"))
    plan = used._jdf.queryExecution().optimizedPlan().toString()
    assert not [step for step in plan.splitlines() if "array_position" in step and ("Filter" in step or "Join" in step)]
    assert used.first().c == "acmeacmeacme"


def lines(spark, scratch, rows):
    spark.createDataFrame(rows, "path string, line_no long, value string").write.parquet(f"{scratch}/log_lines.parquet")
    return scratch


def test_template_counts_and_first_examples(spark, scratch, monkeypatch):
    kept = []
    monkeypatch.setattr(logs, "stored", lambda df, label: kept.append(df) or stored(df, label))
    text = "19/03/04 10:00:00 INFO {}: {}"  # made-up log lines
    root = lines(spark, scratch, [("b.log", 1, text.format("a", "took 7 ms")), ("a.log", 9, text.format("a", "took 8 ms")),
                                  ("a.log", 3, text.format("a", "took 9 ms")), ("a.log", 3, text.format("a", "took 9 ms")),
                                  ("a.log", None, text.format("b", "gone")), ("a.log", 2, text.format("b", "gone")), ("a.out", 1, text.format("b", "gone"))])
    found = logs.log_template_mining(spark, root)
    assert sorted(map(tuple, found.collect())) == [("a:", "took <NUM> ms", 4, "took 9 ms"), ("b:", "gone", 2, "gone")]
    assert found.columns == ["component", "template", "log_count", "example"]
    steps = kept[0]._jdf.queryExecution().sparkPlan().toString().splitlines()
    assert not [step for step in steps if "SortAggregate" in step and "content" in step]  # counting sorts no texts


def test_a_day_of_small_logs_is_stored_in_one_file(spark, scratch):
    rows = [(f"{i}.log", 1, f"19/03/0{1 + i % 3} 10:00:00 INFO a: x") for i in range(60)]  # made-up log lines
    built = logs.build_log_tables(spark, lines(spark, scratch, rows), f"{scratch}/tables")
    assert sorted((r.table_name, r.log_day.day, r.line_count) for r in built.collect()) == [("parsed_lines", day, 20) for day in (1, 2, 3)]
    files = spark.read.parquet(f"{scratch}/tables").select("log_day", F.input_file_name().alias("file")).distinct()
    assert files.count() == 3


def test_streams_start_with_few_partitions_of_state(spark):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, "200")
    try:
        with small_state(spark):
            assert spark.conf.get(name) == "16"
        assert spark.conf.get(name) == "200"
    finally:
        spark.conf.set(name, before)
