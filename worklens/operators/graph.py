"""Connected components by alternating star contractions.

Edges are kept as pairs (larger vertex, smaller vertex). Each round

1. large star: every vertex hands the smallest vertex it knows (itself and
   its neighbours) to its larger neighbours;
2. small star: every vertex and its smaller neighbours point to the smallest
   of them.

Both steps keep connectivity and never add edges, and the paths between
vertices shrink by a constant factor or more per round whatever order the
vertices come in, so a shuffled chain of thousands settles in about a dozen
rounds. At the fixed point every vertex of a component points to the
component's smallest vertex.

A round is two equi-joins and grouped minima: minima combine before the
shuffle and the joins on a vertex with very many edges can be split by
adaptive execution. The edges of every round are written to the shared
folder and read back, which keeps plans short, gives the optimizer true sizes
and lets the job go on when executors are lost. Only a count and a checksum
of the edges return to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.sources.tables import stored

_LEFT, _RIGHT = "0", "1"


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("low"))
    return (both.join(lowest, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
    others = edges.join(lowest, "u").where(F.col("v") != F.col("low")).select(F.col("v").alias("u"), F.col("low").alias("v"))
    return others.unionByName(lowest.select("u", F.col("low").alias("v"))).distinct()


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first()
    return tuple(row)


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """The smallest vertex reachable from each vertex that has an edge.

    ``left`` and ``right`` hold the two ends of an edge, of one orderable type.
    Returns ``vertex`` and ``component``, one row per vertex. Edges with a null
    end and edges from a vertex to itself say nothing and are ignored; repeated
    edges count once; no edges give no rows.
    """
    ends = edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"),
                        (F.col(left) != F.col(right)).alias("proper"))
    current = stored(ends.where("proper").select("u", "v").distinct(), "edges")
    before, now = None, _signature(current)
    while now != before:
        current = stored(_small_star(_large_star(current)), "edges")
        before, now = now, _signature(current)
    roots = current.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("vertex"), F.col("v").alias("component")).unionByName(roots)


def connected_groups(edges: DataFrame, left: str, right: str) -> DataFrame:
    """One row per left value of a two-sided graph (people and projects, say):
    ``group_key`` (smallest left value of its component, by code point) and
    ``group_size`` (left values in the component).

    Both sides become one vertex set: a prefix sorts every left vertex before
    every right vertex, so a component's smallest vertex is a left value.
    """
    ends = edges.select(F.concat(F.lit(_LEFT), F.col(left)).alias("a"), F.concat(F.lit(_RIGHT), F.col(right)).alias("b"))
    people = connected_components(ends, "a", "b").where(F.col("vertex").startswith(_LEFT)).select(
        F.substring("vertex", 2, 1 << 30).alias(left), F.substring("component", 2, 1 << 30).alias("group_key"))
    sizes = people.groupBy("group_key").agg(F.count(F.lit(1)).alias("group_size"))
    return people.join(sizes, "group_key").select(left, "group_key", "group_size")
