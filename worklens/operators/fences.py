"""An optimizer fence: keep later filters above a point in the plan.

Catalyst moves filters as far down as it can, inlining the expressions they
refer to. That is usually right, but not in two cases: after spreading a
coarse input over all cores, a filter that parses or cleans would move back
into the single scan task that read the input; and a filter on a parsed value
would be pushed below the projection that parses it, so the parse runs twice.

A filter on the partition id that is always true is not deterministic, so no
filter is pushed through it; it costs one comparison per row and stays inside
generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """``df`` unchanged, with later filters kept above this point of the plan."""
    return df.where(F.spark_partition_id() >= 0)


def computed(df: DataFrame) -> DataFrame:
    """``df`` unchanged, with its columns computed once at this point of the plan.

    Filters pass a fence that stands right above a projection, and then evaluate its
    expressions a second time. Values exploded as one struct are read by all later steps.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in df.columns]))))
