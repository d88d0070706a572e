"""Mixing sources to target weights by entropy balancing.

Every source gets a share of the mixture's words by its weight. A document of
that source is then taken at a rate between 0 and 2. Among all rates that meet
the source's word target, entropy balancing picks those closest to taking each
document once. They have the form ``min(2, exp(dual * size / (size + mean)))``
with one dual value per source, where ``mean`` is the source's mean size: the
longer a document, the more its rate leans towards the target, within bounds.

The dual values solve a convex problem, found by Newton steps. A step is one
join and one grouped sum over (source, size, number of documents), which Spark
combines before any shuffle; only the largest gap returns to the driver.

Rates become whole copies by systematic rounding: documents stand in a fixed
order of falling size and take a copy whenever the running sum of rates passes
a whole number. Where in its first unit the sum starts is free, so the start
that lands nearest to the target is chosen out of a fixed set. Documents of one
source and size are dealt into salted groups first, so no task has to number a
third of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worklens.llm.rows import word_count
from worklens.sources.tables import stored

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
STARTS = 256
SALTS = 1024

_SOURCE = ["no_source", "source_name"]


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = TOTAL_SHARE,
                   most: int = MOST_COPIES) -> DataFrame:
    """``target`` words for each row of (no_source, source_name, source_size).

    Sources in code-point order, the one without a name last, have the weights
    in turn. They divide ``share`` times all words by weight; a target stops at
    ``most`` times its source's size, and what is left over is divided again among
    the others. Only sums over sources return to the driver.
    """
    rank = F.row_number().over(Window.orderBy(*_SOURCE)) - 1
    weighed = stored(sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))),
                     "source-weights")
    total = share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    full, level = -1, 0.0
    while True:
        capped = F.col("source_size") * most <= F.col("weight") * F.lit(level)
        count, taken, open_weight = weighed.agg(
            F.count_if(capped), F.sum(F.when(capped, F.col("source_size") * most).otherwise(0)),
            F.sum(F.when(capped, 0).otherwise(F.col("weight")))).first()
        if count == full or not open_weight:
            break
        full, level = count, (total - taken) / open_weight
    return weighed.withColumn("target", F.least(F.col("source_size") * float(most), F.col("weight") * F.lit(level)))


def _rate(most: int) -> Column:
    """Copies of a document of this size; documents without words are taken once."""
    tilt = F.col("size") / (F.col("size") + F.col("mean"))
    return (F.when(F.col("size") == 0, 1.0).when(F.col("target") >= most * F.col("source_size"), float(most))
            .otherwise(F.least(F.lit(float(most)), F.exp(F.col("dual") * tilt))))


def _balanced(bins: DataFrame, targets: DataFrame, most: int, tolerance: float = 1e-7) -> DataFrame:
    """``targets`` with the dual value at which each source's rates meet its target."""
    words = F.col("n") * F.col("size")
    tilt = F.col("size") / (F.col("size") + F.col("mean"))
    duals = targets.select("*", F.lit(0.0).alias("dual"), F.lit(None).cast("double").alias("low"),
                           F.lit(None).cast("double").alias("high"))
    while True:
        rate = _rate(most)
        got = bins.where("size > 0").join(duals, _SOURCE).groupBy(*_SOURCE).agg(
            F.sum(words * rate).alias("got"), F.sum(F.when(rate < most, words * tilt * rate).otherwise(0.0)).alias("slope"))
        short = F.col("got") < F.col("target")
        step = F.greatest(F.lit(-16.0), F.least(F.lit(16.0), (F.col("target") - F.col("got")) / F.col("slope")))
        low, high = F.when(short, F.col("dual")).otherwise(F.col("low")), F.when(short, F.col("high")).otherwise(F.col("dual"))
        newton = F.when(F.col("slope") > 0, F.col("dual") + step).otherwise(F.col("dual") + F.when(short, 16.0).otherwise(-16.0))
        inside = (low.isNull() | (newton > low)) & (high.isNull() | (newton < high))
        met = F.coalesce(F.abs(F.col("got") - F.col("target")) <= tolerance * F.col("target"), F.lit(True)) | (
            F.col("target") >= most * F.col("source_size"))
        narrow = F.coalesce(high - low < 1e-12, F.lit(False))
        moved = duals.join(got, _SOURCE, "left").select(
            *targets.columns, F.when(met | narrow, F.col("dual")).when(inside, newton).otherwise((low + high) / 2).alias("dual"),
            low.alias("low"), high.alias("high"), (met | narrow).alias("met"))
        stored_duals = stored(moved, "source-duals")
        duals = stored_duals.drop("met")
        if stored_duals.where("not met").isEmpty():
            # Sums of fractions can differ in their last digits from run to run; rounding makes the rates agree.
            return duals.withColumn("dual", F.round("dual", 9)).drop("low", "high")


def _copies(begin: Column, count: Column, rate: Column, start: Column) -> Column:
    return F.floor(begin + count * rate + start) - F.floor(begin + start)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = WEIGHTS, share: float = TOTAL_SHARE, most: int = MOST_COPIES) -> DataFrame:
    """All rows of ``docs`` as a struct ``row``, with ``size`` (words), ``source_size``,
    ``target`` (words, both of its source) and ``copies`` (0 to ``most``).

    Copies times size, summed over a source, comes near the source's target, and
    is the same in every run. Rows without a source form a source of their own.
    Null and empty texts have size 0 and one copy. Rows that repeat an id are
    separate documents. An empty table gives an empty table.
    """
    sized = docs.select(
        F.struct("*").alias("row"), word_count(F.col(text_col)).alias("size"),
        F.col(source_col).isNull().alias("no_source"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source_name"),
        F.xxhash64(id_col, text_col).alias("place"), F.pmod(F.xxhash64(F.lit(7), F.col(id_col), F.col(text_col)), F.lit(SALTS)).alias("salt"))
    salted = stored(sized.groupBy(*_SOURCE, "size", "salt").agg(F.count(F.lit(1)).alias("n")), "size-counts")
    bins = salted.groupBy(*_SOURCE, "size").agg(F.sum("n").alias("n"))
    sizes = bins.groupBy(*_SOURCE).agg(F.sum(F.col("n") * F.col("size")).alias("source_size"), F.sum("n").alias("docs"))
    targets = source_targets(sizes, weights, share, most).withColumn("mean", F.col("source_size") / F.col("docs"))
    duals = _balanced(bins, targets, most)

    falling = Window.partitionBy(*_SOURCE).orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    rated = bins.join(duals, _SOURCE).withColumn("rate", _rate(most)).withColumn(
        "begin", F.coalesce(F.sum(F.col("n") * F.col("rate")).over(falling), F.lit(0.0)))
    rated = stored(rated.select(*_SOURCE, "size", "n", "rate", "begin", "source_size", "target"), "size-rates")
    tried = rated.select("*", F.explode(F.sequence(F.lit(0), F.lit(STARTS - 1))).alias("k")).withColumn(
        "start", (F.col("k") + 0.5) / STARTS)
    landed = tried.groupBy(*_SOURCE, "start").agg(
        F.sum(F.col("size") * _copies(F.col("begin"), F.col("n"), F.col("rate"), F.col("start"))).alias("taken"), F.first("target").alias("target"))
    starts = landed.groupBy(*_SOURCE).agg(F.min(F.struct(F.abs(F.col("taken") - F.col("target")), "start"))["start"].alias("start"))

    earlier = Window.partitionBy(*_SOURCE, "size").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    group = [*_SOURCE, "size", "salt"]
    groups = (salted.withColumn("skip", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
              .join(rated.drop("n"), [*_SOURCE, "size"]).join(starts, _SOURCE))
    at = F.row_number().over(Window.partitionBy(*group).orderBy("place")) - 1
    placed = sized.withColumn("at", at).join(groups, group)
    copies = _copies(F.col("begin") + (F.col("skip") + F.col("at")) * F.col("rate"), F.lit(1), F.col("rate"), F.col("start"))
    return placed.select("row", "size", "source_size", "target", F.least(copies, F.lit(most)).cast("int").alias("copies"))
