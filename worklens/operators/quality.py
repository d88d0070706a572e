"""Data-quality checks: a check selects offending rows and passes when there are none.

``run_checks`` evaluates every check of a table in a single aggregation (one
pass, partial aggregation on the map side) and reports one row per check.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECK_REPORT_SCHEMA = "table_name string, column_name string, check_name string, failures bigint, status string"


def not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def accepted_values(df: DataFrame, col: str, values: list) -> DataFrame:
    """One row, with its count, per distinct non-NULL value outside ``values``."""
    return df.where(~F.col(col).isin(*values)).groupBy(col).count()


def expression_holds(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false; a NULL result passes."""
    return df.where(~predicate)


@dataclass(frozen=True)
class Check:
    """One declared check. ``kind`` is not_null, accepted_values or expression."""

    column: str
    kind: str
    values: tuple = ()
    predicate: str | None = None
    name: str | None = field(default=None)

    @property
    def label(self) -> str:
        return self.name or self.kind

    def failures(self) -> Column:
        """An aggregate expression counting this check's failures."""
        c = F.col(self.column)
        if self.kind == "not_null":
            return F.count_if(c.isNull())
        if self.kind == "accepted_values":
            return F.count_distinct(F.when(~c.isin(*self.values), c))
        if self.kind == "expression":
            return F.count_if(~F.expr(self.predicate))
        raise ValueError(f"unknown check kind {self.kind!r}")


def status(failures: Column) -> Column:
    """'pass' when a check found no failures, else 'fail'."""
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


def run_checks(df: DataFrame, table_name: str, checks: list[Check]) -> DataFrame:
    """Evaluate ``checks`` on ``df`` in one aggregation; one report row per check."""
    aggregated = df.agg(*[chk.failures().cast("long").alias(f"c{i}") for i, chk in enumerate(checks)])
    stacked = F.inline(F.array(*[
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(chk.column).alias("column_name"),
            F.lit(chk.label).alias("check_name"),
            F.col(f"c{i}").alias("failures"),
        )
        for i, chk in enumerate(checks)
    ]))
    return aggregated.select(stacked).withColumn("status", status(F.col("failures")))


# The declared checks of the two staging relations.
TIME_ENTRY_CHECKS = [
    Check("date", "not_null"),
    Check("client", "not_null"),
    Check("project", "not_null"),
    Check("name", "not_null"),
    Check("hours", "not_null"),
    Check("billable", "not_null"),
    Check("billable", "accepted_values", values=(True, False)),
]

ALLOCATION_CHECKS = [
    Check("client", "not_null"),
    Check("project", "not_null"),
    Check("role", "not_null"),
    Check("name", "not_null"),
    Check("start_date", "not_null"),
    Check("end_date", "not_null"),
    Check("estimated_hours", "not_null"),
]

# Row-level expression checks on allocations (declared but not part of the
# warehouse build's gate).
ALLOCATION_EXPRESSION_CHECKS = [
    Check("start_date", "expression", predicate="start_date <= end_date", name="start_date <= end_date"),
    Check("estimated_hours", "expression", predicate="estimated_hours >= 0", name="estimated_hours >= 0"),
]


def warehouse_checks(entries: DataFrame, allocations: DataFrame) -> DataFrame:
    """All fourteen staging checks, time entries first."""
    return run_checks(entries, "stage_time_entries", TIME_ENTRY_CHECKS).unionByName(
        run_checks(allocations, "stage_allocations", ALLOCATION_CHECKS)
    )
