"""Audits of the tolerant parsing rules over every distinct raw text, and a preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.functions.parsing import is_number, parse_date, to_int, to_number, yes_no
from worklens.functions.text import MISSING_TOKENS, clean_text
from worklens.operators.reports import preview
from worklens.plans.sheets import allocation_landing, raw_allocations, raw_time_entries


def _distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("raw_value")).distinct()


def text_normalization_map(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw name-like text of both sheets with its cleaned form."""
    values = _distinct_values(raw_allocations(spark, root), ["client", "project", "role", "name", "task"]).unionByName(
        _distinct_values(raw_time_entries(spark, root), ["client", "project", "name", "task", "note"])).distinct()
    values = values.where(F.col("raw_value").isNotNull() & ~F.col("raw_value").isin(*MISSING_TOKENS))
    return values.select("raw_value", clean_text("raw_value").alias("cleaned"))


def number_text_parsing(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw hours or estimate text: whether it is a number, its value, its estimate."""
    values = _distinct_values(raw_time_entries(spark, root), ["hours"]).unionByName(
        _distinct_values(raw_allocations(spark, root), ["estimated_hours"])).distinct()
    v = F.col("raw_value")
    return values.where(v.isNotNull()).select(
        "raw_value", is_number(v).alias("is_number"), to_number(v).alias("hours"), to_int(v, 0).alias("estimate"))


def date_text_parsing(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw date text with the date it is read as (NULL when none)."""
    values = _distinct_values(raw_time_entries(spark, root), ["date"]).unionByName(
        _distinct_values(raw_allocations(spark, root), ["start_date", "end_date"])).distinct()
    return values.where(F.col("raw_value").isNotNull()).select("raw_value", parse_date("raw_value").alias("parsed"))


def billable_text_parsing(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw billable text (NULL included) with the flag it is read as."""
    values = raw_time_entries(spark, root).select(F.col("billable").alias("raw_value")).distinct()
    return values.select("raw_value", yes_no("raw_value").alias("billable"))


def preview_clean_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """A handful of cleaned allocation rows for a quick look after loading."""
    return preview(allocation_landing(spark, root), n)
