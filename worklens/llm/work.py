"""Spreading small rows that stand for much work, such as files to read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_TASKS = 20_000


def spread_work(rows: DataFrame, most_tasks: int = MOST_TASKS) -> DataFrame:
    """``rows`` in as many partitions, or in ``most_tasks`` if there are more; a task then takes several rows.

    The number is set, because Spark would merge partitions of so few bytes.
    """
    return rows.repartition(min(max(rows.count(), 1), most_tasks), F.xxhash64(*rows.columns))
