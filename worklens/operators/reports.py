"""The hours report: tracked against allocated hours per person and role.

The report pairs every positive time entry with every allocation of the same
name (names only, not roles), so each side's sum is multiplied by the other
side's row count. That inflation is the report's definition and is kept.

Instead of materialising the many-to-many join (quadratic per person), both
sides are aggregated first and joined once per person:

    per name over entries with hours > 0:  H = sum(hours),            n = count
    per (name, role) over allocations:     E = sum(estimated_hours),  m = count
    joined on name:                        tracked = H * m,  allocated = E * n

This gives the same numbers as the plain join-then-aggregate while the join
only sees one row per person and per (person, role), and partial aggregation
runs before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MIN_HOURS = 100


def _entry_side(entries: DataFrame, by_date: bool) -> DataFrame:
    keys = ["name", "date"] if by_date else ["name"]
    return (
        entries.where((F.col("hours") > 0) & F.col("name").isNotNull())
        .groupBy(*keys)
        .agg(
            F.sum("hours").alias("entry_hours"),
            F.count(F.lit(1)).alias("entry_count"),
            F.max("date").alias("latest_date"),
        )
    )


def _allocation_side(allocations: DataFrame) -> DataFrame:
    return (
        allocations.where(F.col("name").isNotNull())
        .groupBy("name", "role")
        .agg(
            F.sum("estimated_hours").alias("allocated_sum"),
            F.count(F.lit(1)).alias("allocation_count"),
        )
    )


def report_pairs(entries: DataFrame, allocations: DataFrame, by_date: bool = False,
                 join_hint: str | None = None) -> DataFrame:
    """Per (name, role[, date]): both sides' plain sums and counts, joined on name.

    ``join_hint`` (such as "merge" for inputs bucketed on name) overrides the
    join strategy; by default adaptive execution picks it from measured sizes.
    """
    allocation_side = _allocation_side(allocations)
    if join_hint:
        allocation_side = allocation_side.hint(join_hint)
    return _entry_side(entries, by_date).join(allocation_side, "name", "inner")


def hours_report(entries: DataFrame, allocations: DataFrame, min_hours: float = DEFAULT_MIN_HOURS,
                 by_date: bool = False, latest_date: bool = False, join_hint: str | None = None) -> DataFrame:
    """Tracked and allocated hours per (name, role), inflated by the name-only join.

    Keeps groups whose tracked total is strictly above ``min_hours`` and sorts
    by allocated hours descending, then name, role (and date) ascending.
    ``by_date`` adds the entry date to the key; ``latest_date`` adds the latest
    date of the person's positive entries.
    """
    pairs = report_pairs(entries, allocations, by_date, join_hint)
    keys = ["name", "role"] + (["date"] if by_date else [])
    cols = [
        *keys,
        (F.col("entry_hours") * F.col("allocation_count")).alias("total_tracked_hours"),
        (F.col("allocated_sum") * F.col("entry_count")).cast("long").alias("total_allocated_hours"),
    ]
    if latest_date and not by_date:
        cols.append(F.col("latest_date"))
    report = pairs.select(*cols).where(F.col("total_tracked_hours") > F.lit(min_hours))
    return report.orderBy(F.col("total_allocated_hours").desc(), *[F.col(k).asc() for k in keys])


def report_join_fanout(entries: DataFrame, allocations: DataFrame) -> DataFrame:
    """Per (name, role): how many entries and allocations pair up, and their plain sums."""
    return report_pairs(entries, allocations).select(
        "name",
        "role",
        "entry_count",
        "allocation_count",
        (F.col("entry_count") * F.col("allocation_count")).alias("pair_count"),
        F.col("entry_hours").alias("tracked_hours"),
        F.col("allocated_sum").cast("long").alias("allocated_hours"),
    )


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows for a quick look: any ``n`` rows, or the first ``n`` in
    ``order_by`` order (a top-n sort, so only ``n`` rows per task reach the
    final merge)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def weekly_planned_vs_tracked(entries: DataFrame, allocations: DataFrame) -> DataFrame:
    """Planned against tracked hours per person and ISO week (weeks start on Monday).

    An allocation's estimate is spread evenly over the days of its range, and
    each week it touches gets the share of its days falling in that week;
    tracked hours are the entries' hours in the week. Each allocation expands
    to one row per week it touches (not per day), both sides are aggregated
    per (name, week), and a union with a second aggregation combines them, so
    weeks present on only one side appear with zero on the other.
    """
    week = F.date_trunc("week", F.col("start_date")).cast("date")
    last_week = F.date_trunc("week", F.col("end_date")).cast("date")
    days = F.datediff("end_date", "start_date") + 1
    planned = (
        allocations.where(F.col("name").isNotNull())
        .select("name", "start_date", "end_date", "estimated_hours",
                F.explode(F.sequence(week, last_week, F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
        .select(
            "name", "week_start",
            (F.col("estimated_hours") * (F.datediff(F.least(F.col("end_date"), F.date_add("week_start", 6)),
                                                    F.greatest(F.col("start_date"), F.col("week_start"))) + 1)
             / days).alias("planned_hours"),
        )
        .groupBy("name", "week_start")
        .agg(F.sum("planned_hours").alias("planned_hours"), F.lit(0.0).alias("tracked_hours"))
    )
    tracked = (
        entries.where(F.col("name").isNotNull())
        .groupBy("name", F.date_trunc("week", F.col("date")).cast("date").alias("week_start"))
        .agg(F.lit(0.0).alias("planned_hours"), F.sum("hours").alias("tracked_hours"))
    )
    combined = planned.unionByName(tracked).groupBy("name", "week_start").agg(
        F.sum("planned_hours").alias("planned_hours"), F.sum("tracked_hours").alias("tracked_hours"))
    return combined.withColumn(
        "utilisation", F.when(F.col("planned_hours") > 0, F.col("tracked_hours") / F.col("planned_hours")))
