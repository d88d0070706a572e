"""Approximate queries stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from worklens.plans import activity, logs, sheets


@pytest.fixture(params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_distinct_people_per_project_within_five_percent(spark, tables):
    exact = {r.project: r.n for r in sheets.stage_time_entries(spark, tables).groupBy("project")
             .agg(F.count_distinct("name").alias("n")).collect()}
    est = {r.project: r.est_people for r in activity.approx_members_per_project(spark, tables).collect()}
    assert est.keys() == exact.keys()
    for project, n in exact.items():
        assert abs(est[project] - n) <= 0.05 * n


def test_distinct_components_per_hour_within_five_percent(spark, tables):
    parsed = logs.parse_logs(spark, tables)
    exact = {r.hour: r.n for r in parsed.groupBy("hour").agg(F.count_distinct("component").alias("n")).collect()}
    est = {r.hour: r.est_components for r in logs.approx_components_per_hour(spark, tables).collect()}
    assert est.keys() == exact.keys()
    for hour, n in exact.items():
        assert abs(est[hour] - n) <= 0.05 * n


def test_heavy_components_respect_the_thresholds(spark, tables):
    parsed = logs.parse_logs(spark, tables)
    total = parsed.count()
    exact = {r.component: r.n for r in parsed.groupBy("component").agg(F.count(F.lit(1)).alias("n")).collect()}
    reported = {r.component: r for r in logs.approx_heavy_log_components(spark, tables).collect()}
    for component, n in exact.items():
        if n >= 0.011 * total:
            assert component in reported
        if n < 0.009 * total:
            assert component not in reported
    for component, row in reported.items():
        assert abs(row.est_count - exact[component]) <= 0.001 * total
        assert row.est_share == pytest.approx(row.est_count / total)


def test_percentiles_are_values_within_rank_tolerance(spark, tables):
    positive = sheets.stage_time_entries(spark, tables).where("hours > 0")
    values = {}
    for r in positive.select("client", "hours").collect():
        values.setdefault(r.client, []).append(r.hours)
    for row in activity.approx_hours_percentiles_by_client(spark, tables).collect():
        xs = sorted(values[row.client])
        n = len(xs)
        for q, got in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks, f"{got} is not a value of the group"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9
        assert row.p50 <= row.p90 <= row.p99
