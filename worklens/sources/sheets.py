"""Scan landed CSV exports of sheets into text columns with normalized headers.

Sheets arrive as headered CSV files with quoting, doubled quotes and line
breaks inside quoted fields. Spark's defaults would corrupt doubled quotes and
embedded newlines and would silently swap columns when two files order their
headers differently, so the scan fixes the first two with explicit options
and checks the third: every file's header, normalized, must be the same.
"""

from __future__ import annotations

import os
import re
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from worklens.functions.text import MISSING_TOKENS, null_if_missing, strip
from worklens.operators.cleaning import normalize_header
from worklens.sources.records import csv_records
from worklens.sources.tables import stored

CSV_OPTIONS = {
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _reader(spark: SparkSession, glob: str, multi_line: bool):
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower())
    return reader.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)


def _bytes(size: str) -> int:
    """A size as Spark's settings give it, such as ``128MB``."""
    number, unit = re.fullmatch(r"(\d+)\s*([bkmgt]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * max("bkmgt".find(unit), 0) if unit else int(number)


def _cells(spark: SparkSession, paths: str | list[str], schema: StructType, glob: str = "*", multi_line: bool = True) -> DataFrame:
    """The files' data rows as text columns, with their ``path``.

    Spark reads a file with line breaks in its fields as a whole. Where a file is larger than
    one task should read, its records are found first and then parsed by many tasks.
    """
    if multi_line:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob).load(paths)
        if files.where(F.col("length") > _bytes(spark.conf.get("spark.sql.files.maxPartitionBytes"))).select("path").head(1):
            cells = F.from_csv("record", ", ".join(f"{name} string" for name in schema.names), CSV_OPTIONS)
            return csv_records(spark, paths, glob).select("path", cells.alias("cells")).select("path", "cells.*")
    data = _reader(spark, glob, multi_line).option("header", "true").option("enforceSchema", "true").schema(schema).csv(paths)
    return data.select(F.col("_metadata.file_path").alias("path"), "*")


def relative_path(file_path: Column, root: str) -> Column:
    """The part of a scanned file's path below ``root``, with percent-encoded characters decoded."""
    file_path = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    bare = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", "", root).rstrip("/")
    bare = re.sub(r"^/+", "/", bare)
    return F.regexp_extract(file_path, "^.*?" + re.escape(bare) + "/(.*)$", 1)


def arrow_uri(path: str) -> str:
    """A path as Spark lists it, as a URI that Arrow's file systems take."""
    scheme, rest = re.fullmatch(r"(?:([a-zA-Z][a-zA-Z0-9+.-]*):(?://)?)?(.*)", path, re.DOTALL).groups()
    scheme = {None: "file", "s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    return f"{scheme}://" + quote(rest, safe="/:@")


def _arrow_can_open(root: str) -> bool:
    try:
        import pyarrow.fs as pafs

        pafs.FileSystem.from_uri(arrow_uri(root if ":" in root else os.path.abspath(root)))
        return True
    except Exception:
        return False


def _first_records(batches):
    import csv
    import io

    import pandas as pd
    import pyarrow.fs as pafs

    for pdf in batches:
        headers = []
        for path in pdf["path"]:
            fs, inner = pafs.FileSystem.from_uri(arrow_uri(path))
            with fs.open_input_stream(inner) as stream:
                text = io.TextIOWrapper(stream, "utf-8-sig", errors="replace", newline="")
                record = next(csv.reader(text), [])
            headers.append([normalize_header(h) for h in record])
        yield pd.DataFrame({"path": pdf["path"], "header": headers})


def _headers_by_scan(spark: SparkSession, root: str, glob: str, multi_line: bool) -> DataFrame:
    # Rows keep their file order within a task, so the smallest monotonically
    # increasing id among a file's first-block rows is its first record.
    raw = _reader(spark, glob, multi_line).option("header", "false").csv(root)
    first = raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"),
        F.array(*[F.col(c) for c in raw.columns]).alias("record"),
    ).where(F.col("block") == 0).groupBy("path").agg(F.min_by("record", "seq").alias("record"))
    normalized = F.transform(
        F.filter(F.col("record"), lambda x: x.isNotNull()),
        lambda x: F.regexp_replace(F.lower(strip(x)), " ", "_"),
    )
    return first.select("path", normalized.alias("header"))


def sheet_headers(spark: SparkSession, root: str, glob: str = "*.csv", multi_line: bool = True) -> DataFrame:
    """Each file's header record, normalized: one row per file (path, header array).

    The files are listed by Spark (metadata only) and each task reads just the
    start of its files up to the end of the header record, so checking headers
    costs one small read per file rather than a second scan of the data. For
    storage that Arrow's file systems cannot open, the header is taken from a
    scan instead.
    """
    if not _arrow_can_open(root):
        return _headers_by_scan(spark, root, glob, multi_line)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob).load(root).select("path"))
    return files.mapInPandas(_first_records, "path string, header array<string>")


def read_sheet(spark: SparkSession, root: str, glob: str = "*.csv", multi_line: bool = True,
               tokens=MISSING_TOKENS, file_col: str = "export_file") -> DataFrame:
    """One row per data row of every CSV file below ``root`` (any depth).

    Columns: ``file_col`` (the file's path relative to ``root``), then the
    sheet's fields as text under their normalized headers. An empty field or a
    missing-value token reads as NULL; any other text comes back unchanged,
    padding, quotes and line breaks included. Raises ``ValueError`` when two
    files order their (normalized) headers differently.

    ``multi_line`` allows quoted fields to span lines. Large files are then read
    twice, once to find where their records start.
    """
    layouts = [r["header"] for r in sheet_headers(spark, root, glob, multi_line)
               .select("header").distinct().limit(2).collect()]
    if not layouts:
        raise ValueError(f"no sheet files matching {glob!r} below {root}")
    if len(layouts) > 1:
        raise ValueError(f"sheet files order their headers differently: {layouts[0]} vs {layouts[1]}")
    names = [normalize_header(n) for n in layouts[0]]
    schema = StructType([StructField(f"c{i}", StringType()) for i in range(len(names))])
    return _cells(spark, root, schema, glob, multi_line).select(
        relative_path(F.col("path"), root).alias(file_col),
        *[null_if_missing(F.col(c), tokens).alias(n) for c, n in zip(schema.names, names)],
    )


def read_sheets_by_name(spark: SparkSession, paths: list[str], root: str, columns: list[str], tokens=MISSING_TOKENS,
                        file_col: str = "export_file") -> DataFrame:
    """One row per data row of the given CSV files, with the given (normalized) columns.

    Every value comes from the column that its own file's header names, so files
    may order their columns differently or have others besides. A column that a
    file lacks is NULL there. ``paths`` are files below ``root``.

    A column's place is looked up once per file. Each row's values are exploded as one
    struct, so that later filters and expressions, which name a value many times, read it
    from there.
    """
    if _arrow_can_open(root):
        listed = spark.createDataFrame([(path,) for path in paths], "path string").repartition(max(len(paths), 1))
        headers = listed.mapInPandas(_first_records, "path string, header array<string>").withColumn(
            "path", F.replace("path", F.lit("%"), F.lit("%25")))
    else:
        headers = _headers_by_scan(spark, paths, "*", True)
    places = F.array(*[F.array_position("header", F.lit(name)).cast("int") - 1 for name in columns])
    headers = stored(headers.select(relative_path(F.col("path"), root).alias("path"), F.size("header").alias("width"), places.alias("places")), "sheet-headers")
    width = headers.agg(F.max("width")).first()[0] or 1
    schema = StructType([StructField(f"c{i}", StringType(), True) for i in range(width)])
    cells = _cells(spark, paths, schema).select(relative_path(F.col("path"), root).alias("path"), F.array(*schema.names).alias("cells"))
    named = cells.join(headers, "path")
    values = F.struct(*[F.get("cells", F.get("places", F.lit(at))).alias(name) for at, name in enumerate(columns)])
    return named.select(F.col("path").alias(file_col), F.inline(F.array(values))).select(
        file_col, *[null_if_missing(name, tokens).alias(name) for name in columns])


# The file source forgets files older than this against the newest one it has seen, and would never read them if they arrived late.
MAX_FILE_AGE = "36500d"


# Files of one batch at least, and batches of one run at most.
BATCH_FILES, MOST_BATCHES = 64, 8


def files_per_batch(spark: SparkSession, root: str, glob: str) -> int:
    """How many files a batch should take, so that a run over any number of files ends in ``MOST_BATCHES`` or fewer."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob).load(root)
    return max(BATCH_FILES, -(-files.select("path").count() // MOST_BATCHES))


def landed_files(spark: SparkSession, root: str, glob: str = "*.csv", max_files_per_trigger: int = 64) -> DataFrame:
    """A stream of the paths of newly landed files, oldest first by modification time. File contents are not read."""
    files = (spark.readStream.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
             .option("maxFilesPerTrigger", str(max_files_per_trigger)).option("maxFileAge", MAX_FILE_AGE)
             .schema("path string, modificationTime timestamp, length long, content binary").load(root))
    return files.select("path")
