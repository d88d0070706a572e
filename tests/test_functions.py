"""Column expressions against Python references and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from worklens.functions import (
    clean_text,
    composite_key,
    is_number,
    iso_weekday,
    log_fields,
    log_hour,
    log_timestamp,
    month_name,
    null_if_missing,
    parse_date,
    strip,
    surrogate_key,
    title,
    to_int,
    to_number,
    weekday_name,
    yes_no,
)
from worklens.functions.logs import log_match

LETTER_RUNS = regex.compile(r"[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+")
STARTS_WITH_LETTER = regex.compile(r"[\p{Lu}\p{Ll}\p{Lt}]")


def reference_title(s: str) -> str:
    """The title rule written out in Python: each letter run gets a capital first
    letter and a lower-case rest; other runs stay. A letter whose capital is two
    letters capitalizes the first only, and a dotted I becomes a plain i."""
    return "".join((r[0].title() + r[1:].lower()).replace("\u0307", "") if STARTS_WITH_LETTER.match(r) else r
                   for r in LETTER_RUNS.findall(s))


def one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


WHITESPACE = [chr(c) for c in range(0x3000 + 1) if chr(c).isspace()]


def test_strip_removes_exactly_python_whitespace(spark):
    values = [w + "x" + w + "y" + w for w in WHITESPACE] + ["\u200bx\u200b", "\ufeffx"]
    assert one_column(spark, values, strip) == [v.strip() for v in values]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string").orderBy("i")
    assert [r[0] for r in df.select(strip("v")).collect()] == [v.strip() for v in values]


def test_title_examples(spark):
    values = ["o'neil mary-jane 3d ux/UI", "ann o'neil", "ACME", "  said \"ok\", left ", "ΟΔΟΣ ΠΑΝΟΣ", "élan vital",
              "", "x1y2", "\tno"]
    assert one_column(spark, values, clean_text) == [reference_title(v.strip()) for v in values]
    assert one_column(spark, ["o'neil mary-jane 3d ux/UI"], title) == ["O'Neil Mary-Jane 3D Ux/Ui"]


def test_title_keeps_null(spark):
    assert one_column(spark, [None], clean_text) == [None]
    df = spark.createDataFrame([(None,), ("N/A",), (" x ",)], "v string")
    assert [r[0] for r in df.select(title("v")).collect()] == [None, "N/A", " X "]
    from worklens.functions import null_if_missing
    assert [r[0] for r in df.select(null_if_missing("v")).collect()] == [None, None, " x "]
    assert [r[0] for r in df.select(null_if_missing(F.col("v"))).collect()] == [None, None, " x "]


def test_missing_value_tokens_are_whole_cells(spark):
    cells = ["", "N/A", "#NA", "#N/A N/A", "-nan", "1.#IND", "-1.#QNAN", " N/A", "na", "n/a x", "1.#INF"]
    df = spark.createDataFrame([(c,) for c in cells], "v string")
    assert [r[0] for r in df.select(null_if_missing("v")).collect()] == [None] * 7 + cells[7:]


TEXT = st.text(alphabet=st.sampled_from(list("abcXYZ019 -'/.,_\t\n") + ["é", "Ö", "ß", "σ", "Ж", "ж", "\u00a0", "中"]),
               max_size=24)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_clean_text_matches_reference(spark, values):
    expected = [reference_title(v.strip()) for v in values]
    assert one_column(spark, values, clean_text) == expected
    by_name = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string").orderBy("i")
    by_name = by_name.withColumn("v", strip("v")).withColumn("v", title("v"))
    assert [r.v for r in by_name.collect()] == expected


def test_clean_text_is_idempotent(spark):
    values = ["  mIxEd CaSe ", "o'neil", "a-b c", "ΟΔΟΣ"]
    once = one_column(spark, values, clean_text)
    assert one_column(spark, once, clean_text) == once


NUMBERS = [
    ("1.25", True, 1.25, 1), (" 2 ", True, 2.0, 2), ("0", True, 0.0, 0), ("-1", True, -1.0, -1),
    ("7.9", True, 7.9, 7), ("-7.9", True, -7.9, -7), ("1e1", True, 10.0, 10), (".5", True, 0.5, 0),
    ("1.", True, 1.0, 1), ("+3", True, 3.0, 3),
    ("1d", False, None, 0), ("2,5", False, None, 0), ("abc", False, None, 0), ("NaN", False, None, 0),
    ("inf", False, None, 0), ("3h", False, None, 0), ("- 2", False, None, 0), ("N/A", False, None, 0),
    ("", False, None, 0), ("١٢", False, None, 0),
]


def test_number_rules(spark):
    raw = [n[0] for n in NUMBERS]
    assert one_column(spark, raw, is_number) == [n[1] for n in NUMBERS]
    assert one_column(spark, raw, to_number) == [n[2] for n in NUMBERS]
    assert one_column(spark, raw, lambda c: to_int(c, 0)) == [n[3] for n in NUMBERS]
    assert one_column(spark, [None], lambda c: to_int(c, 0)) == [0]


DATES = [
    ("2023-07-03", dt.date(2023, 7, 3)), ("2023-7-3", dt.date(2023, 7, 3)), ("7/3/2023", dt.date(2023, 7, 3)),
    ("12/31/2023", dt.date(2023, 12, 31)), ("2023-07-03 14:30", dt.date(2023, 7, 3)),
    ("2023-07-03 9:05:59", dt.date(2023, 7, 3)), ("2024-02-29", dt.date(2024, 2, 29)),
    ("2023-02-30", None), ("2023-13-01", None), ("31/12/2023", None), ("07.03.2023", None), ("soon", None),
    ("TBD", None), ("N/A", None), (" 2023-07-03", None), ("23-07-03", None),
]


def test_date_rules(spark):
    assert one_column(spark, [d[0] for d in DATES], parse_date) == [d[1] for d in DATES]
    df = spark.createDataFrame([(i, d[0]) for i, d in enumerate(DATES)], "i int, v string").orderBy("i")
    assert [r[0] for r in df.select(parse_date("v")).collect()] == [d[1] for d in DATES]


def test_yes_no(spark):
    raw = ["Yes", " yes ", "YES", "no ", "\tno", "No", "maybe", "y", "true", "1", "0", "Yes.", None, ""]
    expected = [True, True, True, False, False, False, None, None, None, None, None, None, None, None]
    assert one_column(spark, raw, yes_no) == expected


def test_keys(spark):
    df = spark.createDataFrame([("2023-07-03", None, None)], "a string, b string, c string")
    row = df.select(surrogate_key("a").alias("k"), surrogate_key("b").alias("n"),
                    composite_key("b", "c").alias("empty"), composite_key("a", "b").alias("skip")).first()
    assert row.k == "ee6629873dfc27b902de2fc63085004f"
    assert row.n is None
    assert row.empty == "d41d8cd98f00b204e9800998ecf8427e"
    assert row.skip == row.k


def test_calendar_names(spark):
    df = spark.createDataFrame([(dt.date(2023, 7, 3),), (dt.date(2023, 9, 3),)], "d date")
    rows = df.select(iso_weekday("d").alias("w"), weekday_name("d").alias("wn"), month_name("d").alias("mn")).collect()
    assert [(r.w, r.wn, r.mn) for r in rows] == [(1, "Monday   ", "July     "), (7, "Sunday   ", "September")]


# Made-up log lines for the test, covering the grammar's edge cases.
LOG_LINES = [
    "17/06/09 20:10:40 INFO storage.BlockManager: Found block a",
    "prefix 17/06/09 21:00:00 ERROR executor.Executor: boom",
    "17/06/09 21:00:00\tWARN x.Y:\tcontent\twith tabs",
    "17/13/45 03:00:00 INFO util.Utils: impossible date",
    "19/02/30 03:00:00 INFO util.Utils: no such day",
    "19/02/28 24:00:00 INFO util.Utils: no such hour",
    "17/06/09 21:00:02 INFO executor.Executor:",
    "17/06/09 21:00:01 info executor.Executor: lowercase level",
    "    at org.example.Foo.bar(Foo.java:1)",
    "",
    "17/06/09 21:00:03 INFO a:  two spaces before content",
]


def test_log_fields_match_the_grammar(spark):
    pattern = regex.compile(r"(\d{2}/\d{2}/\d{2})\s(\d{2}:\d{2}:\d{2})\s([A-Z]+)\s([^\s]+)\s(.*)", regex.DOTALL)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(LOG_LINES)], "i int, value string")
    m = log_match("value")
    f = log_fields(m)
    rows = df.orderBy("i").select(m.alias("m"), *[f[k].alias(k) for k in
                                                   ("log_date", "log_time", "level", "component", "content")]).collect()
    for line, row in zip(LOG_LINES, rows):
        found = pattern.search(line)
        if found is None:
            assert row.m == ""
        else:
            assert (row.log_date, row.log_time, row.level, row.component, row.content) == found.groups()


def test_log_timestamp_and_hour(spark):
    df = spark.createDataFrame([("17/06/09", "20:10:40"), ("17/13/45", "03:00:00"), ("19/02/30", "03:00:00"),
                                ("19/02/28", "24:00:00"), ("19/02/28", "23:59:60"), ("99/12/31", "23:59:59")],
                               "d string, t string")
    rows = df.select("t", log_timestamp("d", "t").alias("ts")).select("ts", log_hour("t", "ts").alias("h")).collect()
    got = [r.ts for r in rows]
    assert [r.h for r in rows] == [20, None, None, None, None, 23]
    assert got[0] == dt.datetime(2017, 6, 9, 20, 10, 40)
    assert got[1:5] == [None, None, None, None]
    assert got[5] == dt.datetime(2099, 12, 31, 23, 59, 59)


def test_log_timestamp_ignores_session_zone(spark):
    df = spark.createDataFrame([("17/03/26", "02:30:00")], "d string, t string")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        epoch = df.select(F.unix_seconds(log_timestamp("d", "t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert epoch == int(dt.datetime(2017, 3, 26, 2, 30, tzinfo=dt.timezone.utc).timestamp())


GRAMMAR = regex.compile(r"(\d{2}/\d{2}/\d{2})\s(\d{2}:\d{2}:\d{2})\s([A-Z]+)\s([^\s]+)\s(.*)", regex.DOTALL)
SEPARATORS = st.sampled_from([" ", "\t", "  ", "\x0b", ""])
TOKENS = st.text(alphabet=st.sampled_from(list("aZ:.-_0917 ") + ["é", "\t", "ж"]), min_size=0, max_size=8)


@st.composite
def log_lines(draw):
    # Made-up log lines for the test: well-formed, broken and prefixed variants.
    date = draw(st.sampled_from(["17/06/09", "19/13/45", "1/2/03", "19/02/30"]))
    time_ = draw(st.sampled_from(["20:10:40", "24:00:00", "2:10:40", "23:59:60"]))
    level = draw(st.sampled_from(["INFO", "WARN", "info", "E", ""]))
    parts = [draw(TOKENS), date, draw(SEPARATORS), time_, draw(SEPARATORS), level, draw(SEPARATORS),
             draw(TOKENS), draw(SEPARATORS), draw(TOKENS)]
    return "".join(parts)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(log_lines(), min_size=1, max_size=30))
def test_log_fields_match_python_groups(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string").orderBy("i")
    m = log_match("value")
    f = log_fields(m)
    rows = df.select(m.alias("m"), *[f[k].alias(k) for k in ("log_date", "log_time", "level", "component",
                                                              "content")]).collect()
    for line, row in zip(lines, rows):
        found = GRAMMAR.search(line)
        if found is None:
            assert row.m == "", line
        else:
            assert (row.log_date, row.log_time, row.level, row.component, row.content) == found.groups(), line


def test_regex_fields_and_timestamp_from(spark):
    from worklens.functions import regex_fields, timestamp_from

    pattern = r"(\d{2}/\d{2}/\d{2})\s(\d{2}:\d{2}:\d{2})\s([A-Z]+)"
    df = spark.createDataFrame([("17/06/09 20:10:40 INFO x",), ("no match",), ("17/13/45 03:00:00 WARN y",)], "v string")
    rows = df.select(*regex_fields("v", pattern, ["d", "t", "lvl"])).collect()
    assert [tuple(r) for r in rows] == [("17/06/09", "20:10:40", "INFO"), ("", "", ""), ("17/13/45", "03:00:00", "WARN")]
    stamps = df.select(*regex_fields("v", pattern, ["d", "t", "lvl"])).select(timestamp_from("d", "t").alias("ts")).collect()
    assert [r.ts for r in stamps] == [dt.datetime(2017, 6, 9, 20, 10, 40), None, None]


def test_only_dates_in_other_forms_are_taken_apart(spark):
    df = spark.createDataFrame([("2023-02-30",), ("2024-02-29",)], "v string")
    for column in ("v", F.col("v")):
        read = df.select(parse_date(column))
        assert [r[0] for r in read.collect()] == [None, dt.date(2024, 2, 29)]
        assert "try_cast(v" in read._jdf.queryExecution().optimizedPlan().toString()
