"""Custom operators against brute-force Python versions, and plan-shape checks."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from worklens.operators import graph
from worklens.operators.graph import connected_components, connected_groups
from worklens.operators.intervals import overlap_stats
from worklens.operators.ordered import last_flagged, running_count
from worklens.operators.templates import message_template
from worklens.plans import logs, planning, reports
from worklens.sources.tables import stored


def brute_overlaps(rows):
    out = {}
    by_key = {}
    for key, start, end in rows:
        if key is not None and start is not None and end is not None:
            by_key.setdefault(key, []).append((start, end))
    for key, spans in by_key.items():
        pairs = days = 0
        for (s1, e1), (s2, e2) in combinations(spans, 2):
            shared = (min(e1, e2) - max(s1, s2)).days + 1
            if shared > 0:
                pairs += 1
                days += shared
        if pairs:
            out[key] = (pairs, days)
    return out


def test_overlap_stats_equals_all_pairs(spark):
    rng = random.Random(7)
    base = dt.date(2023, 1, 1)
    rows = []
    for i in range(400):
        start = base + dt.timedelta(days=rng.randint(0, 60))
        rows.append((rng.choice(["a", "b", "c", "d", None]), start, start + dt.timedelta(days=rng.randint(0, 20))))
    rows.append(("e", base, base))
    rows.append(("e", base, base))
    rows.append(("f", base, None))
    df = spark.createDataFrame(rows, "name string, s date, e date")
    got = {r.name: (r.overlapping_pairs, r.overlap_days) for r in overlap_stats(df, "name", "s", "e").collect()}
    assert got == brute_overlaps(rows)


def union_find_groups(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for name, project in edges:
        if name is None or project is None:
            continue
        parent[find(("n", name))] = find(("p", project))
    members = {}
    for name, project in edges:
        if name is not None and project is not None:
            members.setdefault(find(("n", name)), set()).add(name)
    return {n: (min(ms), len(ms)) for ms in members.values() for n in ms}


def test_connected_groups_equals_union_find(spark):
    rng = random.Random(3)
    edges = [(f"n{rng.randint(0, 60):02d}", f"p{rng.randint(0, 45):02d}") for _ in range(70)]
    # A long chain forces many propagation rounds.
    edges += [(f"chain{i:02d}", f"link{i}") for i in range(12)] + [(f"chain{i + 1:02d}", f"link{i}") for i in range(11)]
    edges += [(None, "p00"), ("solo", None)]
    df = spark.createDataFrame(edges, "name string, project string")
    got = {r.name: (r.group_key, r.group_size) for r in connected_groups(df, "name", "project").collect()}
    assert got == union_find_groups(edges)


def test_running_count_matches_sequential_count(spark):
    rng = random.Random(11)
    rows = []
    for path in ["a", "b"]:
        line_nos = sorted(rng.sample(range(1, 400), 150))
        rows += [(path, n, rng.random() < 0.3) for n in line_nos]
    df = spark.createDataFrame(rows, "path string, line_no long, flag boolean")
    got = {(r.path, r.line_no): r.seg for r in running_count(df, "path", "line_no", F.col("flag"), "seg", 16).collect()}
    expected, counts = {}, {}
    for path, n, flag in sorted(rows):
        counts[path] = counts.get(path, 0) + int(flag)
        expected[(path, n)] = counts[path]
    assert got == expected


def test_last_flagged_finds_the_position_across_blocks(spark):
    rng = random.Random(12)
    rows = [(path, n, rng.random() < 0.05) for path in ["a", "b"] for n in rng.sample(range(400), 150)]
    df = spark.createDataFrame(rows, "path string, line_no long, flag boolean")
    got = {(r.path, r.line_no): r.at for r in last_flagged(df, "path", "line_no", F.col("flag"), "at", 16).collect()}
    assert got == {(path, n): max((m for other, m, flag in rows if flag and other == path and m <= n), default=None) for path, n, _ in rows}


@pytest.mark.parametrize("operator", [running_count, last_flagged])
def test_blocks_stay_dealt_over_many_tasks(spark, operator):
    df = spark.range(1600).select(F.lit("a").alias("path"), F.col("id").alias("line_no"))
    found = operator(df, "path", "line_no", F.col("line_no") % 3 == 0, "out", 16)
    assert found.select(F.spark_partition_id()).distinct().count() > 4


def test_templates_mask_variable_parts(spark):
    df = spark.createDataFrame([("Stored block blk_207813117 of size 42 to 10.0.0.1:7337",),
                                ("Stored block blk_99 of size 7 to 10.2.3.4:80",),
                                ("Reading /data/x/part-0001.parquet at 0x1f",)], "c string")
    got = [r[0] for r in df.select(message_template(F.col("c"))).collect()]
    assert got[0] == got[1] == "Stored block <ID> of size <NUM> to <IP>"
    assert got[2] == "Reading <PATH> at <HEX>"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_use_no_python_and_no_cartesian_product(spark, small):
    for job in [reports.hours_report, logs.log_component_hour_counts, planning.allocation_overlaps,
                logs.log_error_traces, logs.log_repeated_lines]:
        plan = _plan(job(spark, small))
        assert "Python" not in plan and "Cartesian" not in plan and "BroadcastNestedLoop" not in plan, job.__name__


def test_weekly_planned_vs_tracked_equals_day_by_day_spread(spark):
    from worklens.operators.reports import weekly_planned_vs_tracked

    d = dt.date
    # Made-up allocations and entries for the test.
    allocs = [("ann", d(2023, 7, 5), d(2023, 7, 18), 14), ("ann", d(2023, 7, 10), d(2023, 7, 10), 3),
              ("bo", d(2023, 7, 1), d(2023, 7, 2), 10), (None, d(2023, 7, 1), d(2023, 7, 2), 99)]
    entries = [("ann", d(2023, 7, 11), 2.5), ("ann", d(2023, 8, 1), 1.0), ("cy", d(2023, 7, 3), 4.0)]
    a = spark.createDataFrame(allocs, "name string, start_date date, end_date date, estimated_hours long")
    e = spark.createDataFrame(entries, "name string, date date, hours double")
    got = {(r.name, r.week_start): (round(r.planned_hours, 9), r.tracked_hours)
           for r in weekly_planned_vs_tracked(e, a).collect()}
    expected = {}
    for name, start, end, est in allocs:
        if name is None:
            continue
        n = (end - start).days + 1
        for i in range(n):
            day = start + dt.timedelta(days=i)
            week = day - dt.timedelta(days=day.weekday())
            p, t = expected.get((name, week), (0.0, 0.0))
            expected[(name, week)] = (p + est / n, t)
    for name, day, hours in entries:
        week = day - dt.timedelta(days=day.weekday())
        p, t = expected.get((name, week), (0.0, 0.0))
        expected[(name, week)] = (p, t + hours)
    assert got == {k: (round(v[0], 9), v[1]) for k, v in expected.items()}


def test_sorted_layout_splits_a_hot_value(spark, scratch):
    from worklens.sources.tables import write_sorted

    df = spark.range(4000).select((F.when(F.col("id") % 3 == 0, F.lit(1.5)).otherwise(F.col("id") / 100)).alias("hours"),
                                  F.col("id"))
    stored = write_sorted(df, f"{scratch}/sorted", ["hours"], partitions=8)
    per_file = stored.groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in per_file) < 4000 / 3
    assert stored.count() == 4000


def _chain(order):
    """People linked in a row through shared projects, named by their place in ``order``."""
    names = [f"p{k:04d}" for k in order]
    return [(name, f"j{i:04d}") for i, name in enumerate(names[:-1])] + [
        (name, f"j{i:04d}") for i, name in enumerate(names[1:])]


@pytest.mark.parametrize("order", ["ascending", "shuffled", "inside_out"])
def test_connected_groups_settle_long_chains_in_few_rounds(spark, monkeypatch, order):
    people = list(range(2000))
    if order == "shuffled":
        random.Random(3).shuffle(people)
    elif order == "inside_out":
        people = people[::2] + people[1::2][::-1]
    rounds = []
    monkeypatch.setattr(graph, "stored", lambda df, label: rounds.append(label) or stored(df, label))
    df = spark.createDataFrame(_chain(people), "name string, project string")
    got = connected_groups(df, "name", "project").collect()
    assert {(r.group_key, r.group_size) for r in got} == {("p0000", 2000)}
    assert len(got) == 2000 and len(rounds) <= 24


def test_components_ignore_null_ends_self_edges_and_repeats(spark):
    rows = [(5, 3), (5, 3), (3, 9), (7, 7), (None, 1), (2, None), (20, 21)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = {(r.vertex, r.component) for r in connected_components(df, "a", "b").collect()}
    assert got == {(3, 3), (5, 3), (9, 3), (20, 20), (21, 20)}
    assert connected_components(df.limit(0), "a", "b").count() == 0
