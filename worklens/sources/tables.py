"""Stored tables: raw landing tables, appends, replacements and physical layouts.

All writes go to a location the caller names (for jobs, a fresh folder under
the session's shared checkpoint root), never to a machine-local folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.operators.fences import fence
from worklens.session import fresh_location, warehouse_location
from worklens.sources.versions import replace_table


def spread_coarse(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Spread an input over every core when it arrives in fewer partitions.

    A Parquet row group is never split, so a small table can land in a single
    task while the rest of the cluster idles through the CPU-heavy parsing and
    cleaning that follow. Such an input (fewer partitions than the default
    parallelism, hence at most that many row groups) is redistributed round
    robin; inputs with enough partitions are left alone, so large scans never
    pay for a shuffle of raw rows.

    ``keys`` naming a unique key (such as file and line number) spread the rows
    by its hash; without them rows are dealt round robin, which Spark sorts
    first so that a retried task deals the same rows again. Call it after the
    cheap column and row selection and before the costly work. A fence after
    the redistribution keeps later filters (which may evaluate parsing
    expressions) above it instead of letting the optimizer move them back into
    the single scan task.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) cannot see partition counts.
        return df
    if partitions >= target:
        return df
    spread = df.repartition(target, *keys) if keys else df.repartition(target)
    return fence(spread)


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw table of a landing folder, stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh folder of the session's shared storage and read
    back. Later steps start from files that outlive executors, with a short plan
    and measured sizes."""
    path = fresh_location(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by (optionally schema-qualified) name."""
    return spark.table(name)


def append_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Append rows to a catalog table, creating it when absent. Returns the table."""
    writer = df.write.mode("append").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    spark = df.sparkSession
    spark.catalog.refreshTable(name)
    return spark.table(name)


def append_path(df: DataFrame, path: str) -> DataFrame:
    """Append rows to a Parquet table at ``path``. Returns the table."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, name: str, kind: str = "table", place: str | None = None) -> DataFrame:
    """Expose a result as a stored table (replacing any earlier version) or as a view.

    ``kind="table"`` stores the rows as the table ``name`` of ``place``, by default the
    session's warehouse, in one step: other sessions read the old rows or the new ones
    with ``read_stored``, never a part of them. In this session ``name`` is a view of the
    new rows. ``kind="view"`` registers a temporary view and stores nothing.
    """
    if kind not in ("table", "view"):
        raise ValueError(f"unknown materialization {kind!r}")
    if kind == "table":
        df = replace_table(df, place or warehouse_location(df.sparkSession), name)
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name) if kind == "view" else df


def write_bucketed(df: DataFrame, name: str, key: str, buckets: int, path: str | None = None) -> DataFrame:
    """Store ``df`` hash-bucketed and sorted by ``key`` so that joins and
    aggregations on ``key`` between equally bucketed tables need no shuffle. A
    bucket is one file, sorted as a whole."""
    writer = df.repartition(buckets, key).write.mode("overwrite").format("parquet").bucketBy(buckets, key).sortBy(key)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def write_sorted(df: DataFrame, path: str, cols: list[str], partitions: int | None = None) -> DataFrame:
    """Store ``df`` range-partitioned and sorted by ``cols``: each file covers a
    narrow value range, so range filters skip files and row groups by their
    min/max statistics. Returns the stored table.

    Range partitioning cannot split equal keys, so a hash of the whole row is
    added as the last range key: a value shared by a large share of the rows
    spreads over consecutive files instead of filling one task, and each file
    still covers a narrow range of ``cols``.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tie = F.xxhash64(*[F.col(c) for c in df.columns])
    df.repartitionByRange(n, *[F.col(c) for c in cols], tie).sortWithinPartitions(*cols) \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
