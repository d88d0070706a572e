"""Log jobs over a landing folder holding ``log_lines`` (path, line_no, value) and
``log_files`` (path, app_id, host, modified_at).

Only files whose path ends in ``.log`` are log files; rotated (``.log.1``) and
``.out`` files are skipped, at any folder depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worklens.operators import logs as ops
from worklens.operators.ordered import last_flagged, running_count
from worklens.operators.templates import message_template
from worklens.session import fresh_location
from worklens.sources.tables import materialize, read_raw, spread_coarse, stored


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every ``.log`` file of the landing folder (the path filter reaches
    the scan; the lines are then spread over all cores if the input is coarse)."""
    return spread_coarse(ops.log_files_only(read_raw(spark, root, "log_lines")), ["path", "line_no"])


def log_files(spark: SparkSession, root: str) -> DataFrame:
    """The listing rows of every ``.log`` file (path, app, host, modification time)."""
    return ops.log_files_only(read_raw(spark, root, "log_files"))


def parsed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Parsed lines with their path and line number kept."""
    return ops.parse_logs(log_lines(spark, root))


def parse_logs(spark: SparkSession, root: str) -> DataFrame:
    """Lines that fit the log grammar, split into fields, with UTC timestamp and hour."""
    return parsed_lines(spark, root).select(*ops.PARSED_COLUMNS)


def log_component_hour_counts(spark: SparkSession, root: str) -> DataFrame:
    """The whole log job: parse every line of every .log file and count per component and hour."""
    return ops.log_counts(parsed_lines(spark, root), ("component", "hour"))


def log_counts_by_level_hour(spark: SparkSession, root: str) -> DataFrame:
    """Parsed lines per level and hour of day (NULL hour is a group)."""
    return ops.log_counts(parsed_lines(spark, root), ("level", "hour"))


def log_counts_by_component_day(spark: SparkSession, root: str) -> DataFrame:
    """Parsed lines per component and UTC calendar day (NULL day for bad timestamps)."""
    return ops.log_counts(ops.with_log_day(parsed_lines(spark, root)), ("component", "day"))


def log_error_share_by_component(spark: SparkSession, root: str) -> DataFrame:
    """Per component: lines, error and warning lines, and the share of errors."""
    counted = parsed_lines(spark, root).groupBy("component").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("level") == "ERROR").alias("error_lines"),
        F.count_if(F.col("level") == "WARN").alias("warn_lines"),
    )
    return counted.withColumn("error_share", F.col("error_lines") / F.col("lines"))


def log_hourly_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines per component in hourly event-time windows (UTC), empty windows absent."""
    parsed = parsed_lines(spark, root).where(F.col("ts").isNotNull())
    return parsed.groupBy("component", F.window("ts", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("log_count"))


def log_bad_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed lines whose date or time names no real moment, so they get no hour."""
    return parsed_lines(spark, root).where(F.col("ts").isNull()).select(
        "path", "line_no", "log_date", "log_time", "component")


def log_malformed_lines(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Quarantine: lines of .log files that the parser rejects, stored as a table."""
    rejected = ops.malformed_lines(log_lines(spark, root)).select("path", "line_no", "value")
    return materialize(rejected, "log_quarantine", "table", location)


def build_log_tables(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Parse all log files once and keep every line in one of three tables.

    ``parsed_lines`` holds lines with a timestamp, by day; ``undated_lines`` those whose
    date or time names no real moment; ``rejected_lines`` the text of all others. One
    write stores them as partitions below ``location`` and replaces what an earlier
    build left there. Lines are first brought together by day in portions of even size, so
    that a task sorts one portion however large the input's files are. Returns the number of
    lines per table and day.
    """
    path = location or fresh_location(spark, "log-tables")
    fields = ops.with_log_day(ops.with_log_fields(log_lines(spark, root)))
    table = F.when(~F.col("__matched"), "rejected_lines").when(F.col("ts").isNull(), "undated_lines").otherwise("parsed_lines")
    lines = fields.select("path", "line_no", *ops.PARSED_COLUMNS, F.when(~F.col("__matched"), F.col("value")).alias("value"),
                          table.alias("table_name"), F.col("day").alias("log_day"))
    lines.hint("rebalance", "table_name", "log_day").write.mode("overwrite").partitionBy("table_name", "log_day").parquet(path)
    kept = spark.read.schema(lines.schema).parquet(path)
    for name, columns in (("parsed_lines", ops.PARSED_COLUMNS), ("undated_lines", ops.PARSED_COLUMNS), ("rejected_lines", ["value"])):
        days = ["log_day"] if name == "parsed_lines" else []
        kept.where(F.col("table_name") == name).select("path", "line_no", *columns, *days).createOrReplaceTempView(name)
    return kept.groupBy("table_name", "log_day").agg(F.count(F.lit(1)).alias("line_count"))


def log_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty lines equal, byte for byte, to the line numbered one lower in the same file.

    Neighbours are found on 128-bit hashes of the lines, joined on path, number
    and hash; texts are only read for the lines found. No per-file ordering or
    grouping is needed, so a huge file spreads over tasks.
    """
    lines = log_lines(spark, root).where(F.length("value") > 0).select("path", "line_no", "value")
    marks = stored(lines.select("path", "line_no", F.xxhash64("value").alias("a"), F.xxhash64(F.lit(1), "value").alias("b")), "line-marks")
    previous = marks.withColumn("line_no", F.col("line_no") + 1)
    repeats = marks.join(previous, ["path", "line_no", "a", "b"], "left_semi").select("path", "line_no")
    return lines.join(repeats, ["path", "line_no"], "left_semi")


def log_error_traces(spark: SparkSession, root: str) -> DataFrame:
    """Each ERROR line with the number of stack-trace lines right after it in its file.

    A trace line is non-empty and does not fit the grammar; a run ends at the
    first empty or matching line. Every non-trace line opens a segment: its
    segment number is the running count of non-trace lines up to it (in
    line-number order within the file), and the trace lines that follow share
    that number. A scalable running count (see ``operators.ordered``) replaces
    a per-file window, and one aggregation per segment counts the traces. Lines are
    parsed once, and only trace lines keep their text.
    """
    boundary = F.col("__matched") | (F.length("value") == 0)
    lines = stored(ops.with_log_fields(log_lines(spark, root)).select(
        "path", "line_no", F.when(~boundary, F.col("value")).alias("value"), "component", boundary.alias("__boundary"),
        (F.col("__matched") & (F.col("level") == "ERROR")).alias("__error")), "parsed-lines")
    numbered = running_count(lines, "path", "line_no", F.col("__boundary"), "__segment")
    traces = numbered.where(~F.col("__boundary")).groupBy("path", "__segment").agg(
        F.count(F.lit(1)).alias("trace_lines"),
        F.min_by("value", "line_no").alias("first_trace"),
    )
    errors = numbered.where("__error")
    return errors.join(traces, ["path", "__segment"], "left").select(
        "path", "line_no", "component",
        F.coalesce(F.col("trace_lines"), F.lit(0)).cast("long").alias("trace_lines"),
        "first_trace",
    )


# A class name of two parts or more at the start of a line, as stack traces write exceptions.
EXCEPTION_LINE = r"^(?:Caused by: )?([A-Za-z_$][A-Za-z0-9_$]*(?:\.[A-Za-z_$][A-Za-z0-9_$]*)+)(?::|\z)"


def log_exception_summary(spark: SparkSession, root: str) -> DataFrame:
    """The exceptions behind the stack traces after parsed lines, by component: how many traces, on how many applications and hosts, and when.

    A trace counts for its root cause, the class in its last exception line. Only line numbers
    are put in order, to find the line before each trace; what that line says is looked up for
    the traces found. They are reduced to one row per file before files are looked up.
    """
    boundary = F.col("__matched") | (F.length("value") == 0)
    found = F.regexp_extract("value", EXCEPTION_LINE, 1)
    lines = stored(ops.with_log_fields(log_lines(spark, root)).select(
        "path", "line_no", F.when(~boundary & (found != ""), found).alias("exception"), F.when(F.col("__matched"), F.struct("component", "ts")).alias("before"),
        boundary.alias("__boundary")).where("__boundary OR exception IS NOT NULL"), "trace-lines")
    causes = last_flagged(lines.select("path", "line_no", "exception", "__boundary"), "path", "line_no", F.col("__boundary"), "opened").where(
        "exception IS NOT NULL AND opened IS NOT NULL").groupBy("path", "opened").agg(F.max_by("exception", "line_no").alias("exception"))
    openers = lines.where("before IS NOT NULL").select("path", F.col("line_no").alias("opened"), "before")
    # The traces are hashed, so that the many lines beside them need no sorting.
    traces = openers.join(causes.hint("shuffle_hash"), ["path", "opened"]).groupBy("path", "opened").agg(
        F.max("exception").alias("exception"), F.max("before").alias("before"))
    per_file = traces.groupBy("exception", "before.component", "path").agg(
        F.count(F.lit(1)).alias("traces"), F.min("before.ts").alias("first_ts"), F.max("before.ts").alias("last_ts"))
    return per_file.join(log_files(spark, root).select("path", "app_id", "host"), "path", "left").groupBy("exception", "component").agg(
        F.sum("traces").alias("traces"), F.count_distinct("app_id").alias("apps"), F.count_distinct("host").alias("hosts"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def log_file_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per .log file: app and host, line and parsed-line counts, and the time range covered.

    Lines are aggregated per path before the join, so the join sees one row per file.
    """
    per_file = ops.with_log_fields(log_lines(spark, root)).groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("__matched")).alias("parsed_lines"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    files = log_files(spark, root).select("path", "app_id", "host")
    return files.join(per_file, "path", "left").select(
        "path", "app_id", "host",
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.col("parsed_lines"), F.lit(0)).cast("long").alias("parsed_lines"),
        "first_ts", "last_ts",
    )


def log_host_hour_counts(spark: SparkSession, root: str) -> DataFrame:
    """Parsed lines per worker host and hour of day.

    Counts per (path, hour) first, then joins the file listing on path (one
    row per file and hour) and sums per (host, hour).
    """
    per_file = ops.log_counts(parsed_lines(spark, root), ("path", "hour"))
    files = log_files(spark, root).select("path", "host")
    return per_file.join(files, "path", "inner").groupBy("host", "hour").agg(
        F.sum("log_count").cast("long").alias("log_count"))


def top_components_per_hour(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` busiest components in each hour of day, ties by component name.

    The ranking window runs over one row per (hour, component), so each hour's
    partition holds one row per distinct component, not its lines.
    """
    counts = ops.log_counts(parsed_lines(spark, root).where(F.col("hour").isNotNull()), ("hour", "component"))
    w = Window.partitionBy("hour").orderBy(F.col("log_count").desc(), F.col("component").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "hour", F.col("rank").cast("int").alias("rank"), "component", "log_count")


def approx_components_per_hour(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct components per hour of day (HyperLogLog++, ~1% standard error)."""
    return parsed_lines(spark, root).groupBy("hour").agg(
        F.approx_count_distinct("component", rsd).cast("double").alias("est_components"))


def approx_heavy_log_components(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Components producing at least ``share`` of all parsed lines.

    Counts per component are partial aggregates merged after the shuffle, so
    they are exact; the total is their sum, so lines are parsed once.
    """
    counts = stored(parsed_lines(spark, root).groupBy("component").agg(F.count(F.lit(1)).cast("double").alias("est_count")), "component-counts")
    total = counts.agg(F.sum("est_count")).first()[0]
    return counts.withColumn("est_share", F.col("est_count") / total).where(F.col("est_share") >= share)


# Stands for a missing line number, which comes before all others.
_NO_LINE = -(1 << 63)


def log_template_mining(spark: SparkSession, root: str) -> DataFrame:
    """Lines per (component, template), where the template masks the variable parts
    of the content (numbers, hexadecimal ids, addresses, paths, quoted values).

    ``example`` is the content of the template's first line by path and number. Lines are
    counted per file with numbers only, so no task sorts its lines' texts; the texts of the
    examples are then read by their places.
    """
    def with_template(lines: DataFrame) -> DataFrame:
        return ops.parse_logs(lines).withColumn("template", message_template(F.col("content")))

    lines = log_lines(spark, root).withColumn("at", F.coalesce("line_no", F.lit(_NO_LINE)))
    per_file = with_template(lines).groupBy("component", "template", "path").agg(F.count(F.lit(1)).alias("log_count"), F.min("at").alias("at"))
    templates = stored(per_file.groupBy("component", "template").agg(
        F.sum("log_count").alias("log_count"), F.min(F.struct("path", "at")).alias("first")).select("component", "template", "log_count", "first.*"), "templates")
    examples = with_template(lines.join(templates.select("path", "at"), ["path", "at"], "left_semi")).groupBy(
        "component", "template", "path", "at").agg(F.min("content").alias("example"))
    return templates.join(examples, ["component", "template", "path", "at"]).select("component", "template", "log_count", "example")


def log_level_anomalies(spark: SparkSession, root: str, factor: int = 3, min_errors: int = 3) -> DataFrame:
    """Clock hours in which a component's share of error lines is over ``factor`` times its share in all other hours.

    Hours with fewer than ``min_errors`` errors don't count, nor do components with
    lines in one hour only. Shares are compared as whole numbers, without rounding.
    """
    parsed = parsed_lines(spark, root).where(F.col("ts").isNotNull())
    hours = parsed.groupBy("component", F.date_trunc("hour", "ts").alias("window_start")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("level") == "ERROR").alias("error_lines"))
    component = Window.partitionBy("component")
    other_lines = F.sum("lines").over(component) - F.col("lines")
    other_errors = F.sum("error_lines").over(component) - F.col("error_lines")
    compared = hours.select("*", other_lines.alias("other_lines"), other_errors.alias("other_errors")).where("other_lines > 0")
    wide = "decimal(38,0)"
    above = (F.col("error_lines").cast("decimal(19,0)") * F.col("other_lines").cast("decimal(18,0)")).cast(wide) > (
        F.col("other_errors").cast("decimal(19,0)") * F.col("lines").cast("decimal(18,0)")).cast(wide) * factor
    return compared.where((F.col("error_lines") >= min_errors) & above).select(
        "component", "window_start", "lines", "error_lines", (F.col("error_lines") / F.col("lines")).alias("error_share"),
        (F.col("other_errors") / F.col("other_lines")).alias("usual_share"))
