"""Log parsing and counting.

Parsing runs the grammar once per line and explodes the (at most one) match,
so lines without a match drop out with no second pattern run; counting is a
grouped aggregate with partial aggregation before the shuffle, so a component
holding a large share of all lines only adds one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.functions.logs import LOG_PATTERN, log_day, log_fields, log_hour, log_matches, log_timestamp

PARSED_COLUMNS = ["log_date", "log_time", "level", "component", "content", "ts", "hour"]


def log_files_only(df: DataFrame, path_col: str = "path", suffix: str = ".log") -> DataFrame:
    """Keep lines of files whose path ends in ``suffix`` (``.log.1`` and ``.out`` go)."""
    return df.where(F.col(path_col).endswith(suffix))


def matches_grammar(value: Column) -> Column:
    """True when the line contains a match of the log grammar anywhere."""
    return value.rlike(LOG_PATTERN)


def _with_fields(lines: DataFrame, value_col: str, keep_unmatched: bool) -> DataFrame:
    # One pattern run per line: the (at most one) match is exploded, so lines
    # without a match vanish without a filter that would run the pattern again.
    explode = F.explode_outer if keep_unmatched else F.explode
    parsed = lines.select("*", explode(log_matches(value_col)).alias("__match"))
    fields = log_fields("__match")
    parsed = parsed.withColumns({name: fields[name] for name in ("log_date", "log_time", "level", "component", "content")})
    parsed = parsed.withColumn("ts", log_timestamp("log_date", "log_time"))
    parsed = parsed.withColumn("hour", log_hour("log_time", "ts"))
    return parsed.withColumn("__matched", F.col("__match").isNotNull()).drop("__match")


def with_log_fields(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """All lines with the parsed fields added and ``__matched`` telling whether the
    line fits the grammar; fields are NULL where it does not. Other columns
    (such as path and line number) are kept."""
    return _with_fields(lines, value_col, keep_unmatched=True)


def parse_logs(lines: DataFrame, value_col: str = "value", keep_value: bool = False) -> DataFrame:
    """Lines that fit the log grammar, with date, time, level, component, content,
    UTC timestamp and hour of day. Lines that do not fit (stack-trace
    continuations, blanks, lower-case levels, a line ending after the component)
    are dropped. A well-shaped but impossible date or time gives a NULL
    timestamp and hour, never an error.
    """
    parsed = _with_fields(lines, value_col, keep_unmatched=False).drop("__matched")
    return parsed if keep_value else parsed.drop(value_col)


def matching_lines(lines: DataFrame, pattern: str = LOG_PATTERN, value_col: str = "value") -> DataFrame:
    """Lines containing a match of ``pattern``; stack traces and blanks go."""
    return lines.where(F.col(value_col).rlike(pattern))


def malformed_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines that do not fit the log grammar, unchanged."""
    return lines.where(~matches_grammar(F.col(value_col)))


def log_counts(parsed: DataFrame, keys=("component", "hour")) -> DataFrame:
    """Line count per group (NULL keys form groups), repeated lines included."""
    return parsed.groupBy(*keys).agg(F.count(F.lit(1)).alias("log_count"))


def with_log_day(parsed: DataFrame) -> DataFrame:
    """Add ``day``, the UTC calendar day of a parsed line (NULL when ts is NULL)."""
    return parsed.withColumn("day", F.when(F.col("ts").isNotNull(), log_day("log_date")))
