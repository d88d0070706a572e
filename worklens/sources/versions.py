"""Stored tables that are replaced in one step, as a whole or in parts.

A place holds any number of tables. New rows go to folders that nobody reads yet. Then one
small file is added to the place's log, which names the folders that now count, for as many
tables as the change concerns. Spark shows such a file at once or not at all, so a reader
sees all of a change or nothing of it, and a run that stopped half-way changed nothing. Old
folders stay as they are for readers that still use them; nothing is deleted here.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_LOG = "version long, id string, table string, part string, folder string, schema string"
WHOLE = "all"


@dataclass(frozen=True)
class Change:
    """New folders of a table by part, and the parts that go. A part without rows has no folder."""

    table: str
    folders: dict[str, str] = field(default_factory=dict)
    gone: tuple[str, ...] = ()
    schema: str = ""


def _log(spark: SparkSession, place: str) -> DataFrame:
    try:
        return spark.read.schema(_LOG).parquet(f"{place}/log")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LOG)


def _current(spark: SparkSession, place: str, table: str) -> list:
    """The table's latest rows of the log, one per part."""
    latest = F.max_by(F.struct("folder", "schema"), F.struct("version", "id")).alias("last")
    return _log(spark, place).where(F.col("table") == table).groupBy("part").agg(latest).where("last.folder IS NOT NULL").select("part", "last.*").collect()


def parts_of(spark: SparkSession, place: str, table: str) -> set[str]:
    """The names of a table's parts; none for a table that was never stored."""
    return {row.part for row in _current(spark, place, table)}


def write_rows(df: DataFrame, place: str, table: str, part: str | None = None, replaced: set[str] | None = None) -> Change:
    """Write rows that ``publish`` can show: the whole table, or one part for each value of the text column ``part``, which is not stored.

    ``replaced`` names the parts that the rows stand for; those without rows go. By default the whole table is replaced.
    """
    spark = df.sparkSession
    replaced = parts_of(spark, place, table) if replaced is None else replaced
    folder, rows = f"{table}/{uuid.uuid4().hex}", df if part is None else df.drop(part)
    if part is None:
        df.write.parquet(f"{place}/{folder}")
        found = {WHOLE: folder}
    else:
        # Files of even size, each within one part.
        df.withColumnRenamed(part, "in_part").hint("rebalance", "in_part").write.partitionBy("in_part").parquet(f"{place}/{folder}")
        names = spark.read.schema(StructType([*rows.schema.fields, StructField("in_part", StringType())])).parquet(f"{place}/{folder}")
        found = {row[0]: f"{folder}/in_part={row[0]}" for row in names.select("in_part").distinct().collect()}
    return Change(table, found, tuple(sorted(replaced - set(found))), rows.schema.json())


def written_rows(spark: SparkSession, place: str, change: Change) -> DataFrame:
    """The rows that a change brings, whether published or not."""
    schema = StructType.fromJson(json.loads(change.schema))
    return spark.read.schema(schema).parquet(*(f"{place}/{f}" for f in change.folders.values())) if change.folders else spark.createDataFrame([], schema)


def publish(spark: SparkSession, place: str, changes: list[Change]) -> None:
    """Make all ``changes`` visible in one step."""
    version = (_log(spark, place).agg(F.max("version")).first()[0] or 0) + 1
    change = uuid.uuid4().hex
    rows = [(version, change, c.table, part, folder, c.schema) for c in changes for part, folder in [*c.folders.items(), *((name, None) for name in c.gone)]]
    if rows:
        spark.createDataFrame(rows, _LOG).coalesce(1).write.parquet(f"{place}/log/change={change}")


def read_stored(spark: SparkSession, place: str, table: str, parts: set[str] | None = None, schema: StructType | str | None = None) -> DataFrame:
    """The rows of a stored table, or of some ``parts``. ``schema`` is that of a table which may not be there yet."""
    current = _current(spark, place, table)
    if not current and schema is None:
        raise LookupError(f"no table {table!r} at {place}")
    kept = [f"{place}/{row.folder}" for row in current if parts is None or row.part in parts]
    schema = StructType.fromJson(json.loads(current[0].schema)) if current else schema
    return spark.read.schema(schema).parquet(*kept) if kept else spark.createDataFrame([], schema)


def replace_table(df: DataFrame, place: str, table: str) -> DataFrame:
    """Store ``df`` as the table's new version and return it. Readers of the old version keep it."""
    change = write_rows(df, place, table)
    publish(df.sparkSession, place, [change])
    return written_rows(df.sparkSession, place, change)
