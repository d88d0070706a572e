"""Text rules on unusual values, and the findings on planned work and logs, worked by hand."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from worklens.functions.parsing import parse_date
from worklens.functions.text import clean_text
from worklens.operators.fences import computed
from worklens.operators.templates import message_template
from worklens.plans import logs, planning


@pytest.mark.parametrize("by_name", [True, False])
def test_dates_end_where_the_text_ends(spark, by_name):
    df = spark.createDataFrame([("2023-07-03\n",), ("7/3/2023\r",), ("2023-07-03",)], "x string")
    assert [r.d for r in df.select(parse_date("x" if by_name else F.col("x")).alias("d")).collect()] == [None, None, dt.date(2023, 7, 3)]


@pytest.mark.parametrize("by_name", [True, False])
def test_cleaning_cleaned_text_changes_nothing(spark, by_name):
    texts = ["ﬁrst", "ßx", "ALİYE", "o'neil mary-jane 3d ux/UI", "ǆ ǅ", " éTÉ "]
    once = spark.createDataFrame([(t,) for t in texts], "x string").select(clean_text("x" if by_name else F.col("x")).alias("x"))
    twice = once.select("x", clean_text("x" if by_name else F.col("x")).alias("y")).collect()
    assert [r.x for r in twice] == [r.y for r in twice]
    assert twice[2].x == "Aliye" and twice[3].x == "O'Neil Mary-Jane 3D Ux/Ui"


@pytest.mark.parametrize("text", ["a" * 100_000, "/ab" * 40_000, "a." * 50_000, "9" * 100_000, "a-" * 50_000 + "1"])
def test_templates_of_very_long_messages_are_quick(spark, text):
    df = spark.createDataFrame([("short",)], "x string")
    df.select(message_template(F.col("x"))).collect()
    began = time.monotonic()
    assert df.select(message_template(F.lit(text))).first()[0]
    assert time.monotonic() - began < 3


def _log_table(spark, folder, lines):
    spark.createDataFrame([("a.log", i, line) for i, line in enumerate(lines, 1)], "path string, line_no long, value string").write.parquet(
        f"{folder}/log_lines.parquet")


def test_templates_are_counted_per_component(spark, scratch):
    _log_table(spark, scratch, [f"19/03/04 10:00:0{i} INFO store.Keeper: Block rdd_{i} kept in /tmp/x/{i} for {i} ms" for i in range(4)] + [
        "19/03/04 10:00:09 INFO store.Keeper: Done"])
    got = {(r.component, r.template): r.log_count for r in logs.log_template_mining(spark, scratch).collect()}
    assert got == {("store.Keeper:", "Block <ID> kept in <PATH> for <NUM> ms"): 4, ("store.Keeper:", "Done"): 1}


def test_hours_with_unusually_many_errors_are_found(spark, scratch):
    def hour(h, errors, lines, component="a:"):
        return [f"19/03/04 {h:02}:00:00 {'ERROR' if i < errors else 'INFO'} {component} x" for i in range(lines)]

    # a: has 4 of 8 errors at 10 against 1 of 10 elsewhere. b: is known from one hour only, c: has exactly three times its usual share.
    _log_table(spark, scratch, [*hour(10, 4, 8), *hour(11, 1, 10), *hour(10, 5, 5, "b:"), *hour(10, 3, 10, "c:"), *hour(12, 1, 10, "c:")])
    got = [tuple(r) for r in logs.log_level_anomalies(spark, scratch).collect()]
    assert got == [("a:", dt.datetime(2019, 3, 4, 10), 8, 4, 0.5, 0.1)]


@pytest.fixture()
def planned_and_logged(spark, scratch):
    landed = dt.datetime(2023, 8, 1, 6)
    plans = [("acme", "apollo", "dev", "ann", "plan", "2023-07-03", "2023-07-10", "10"), ("acme", "zephyr", "dev", "ann", "plan", "2023-07-03", "2023-07-20", "5"),
             ("acme", None, "dev", "bob", "plan", "2023-07-03", "2023-07-31", "5"), ("acme", "late", "dev", "bob", "plan", "2023-07-03", "2023-08-01", "5")]
    work = [("Acme", "Apollo", "Ann ", "plan", "2023-07-04", "6"), ("acme", "apollo", "ann", "plan", "2023-07-05", "4"),
            ("acme", "apollo", "ann", "plan", "2023-07-06", "1"), ("acme", "apollo", "ann", "test", "2023-07-06", "2"), ("acme", "apollo", "ann", "plan", "2023-07-07", "-9")]
    spark.createDataFrame([("f.csv", i, *p, landed) for i, p in enumerate(plans)], "export_file string, row_no long, client string, project string, role string, "
                          "name string, task string, start_date string, end_date string, estimated_hours string, landed_at timestamp").write.parquet(f"{scratch}/allocation_rows.parquet")
    spark.createDataFrame([("f.csv", i, *w, None, "Yes", landed) for i, w in enumerate(work)], "export_file string, row_no long, client string, project string, name string, "
                          "task string, date string, hours string, note string, billable string, landed_at timestamp").write.parquet(f"{scratch}/time_entry_rows.parquet")
    return scratch


def test_ended_plans_without_work_are_stale(spark, planned_and_logged):
    got = {(r.name, r.project, r.days_since_end) for r in planning.stale_allocations(spark, planned_and_logged).collect()}
    assert got == {("Ann", "Zephyr", 12), ("Bob", None, 1)}


def test_a_project_overruns_on_the_first_day_above_its_plan(spark, planned_and_logged):
    got = [tuple(r) for r in planning.project_overruns(spark, planned_and_logged).collect()]
    assert got == [("Acme", "Apollo", 10, dt.date(2023, 7, 6), 13.0)]


def test_filters_read_computed_columns_instead_of_computing_them_again(spark):
    rows = computed(spark.range(5).selectExpr("id", "id * 7 AS `a b`")).where("`a b` > 7")
    assert rows.columns == ["id", "a b"] and sorted(map(tuple, rows.collect())) == [(2, 14), (3, 21), (4, 28)]
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("* 7") == 1
