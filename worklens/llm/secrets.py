"""Secret scans that link the parts of a credential.

Some credentials can be recognised alone: an assignment to a name such as
``password``, an access identifier, a long run of hexadecimal digits. Others
are only suspicious: a bare 40-character secret or a service address could be
anything. Such a weak candidate is reported only if its complementary parts
occur near it: a bare secret needs an access identifier, an address needs an
access identifier and a secret.

Patterns run inside Spark on whole texts, once per row. A pattern's matches and
the text between them give the positions by a running sum. Weak candidates and
the parts they need meet in an interval join: both sides are cut into cells as
wide as the scope, joined on document and cell, and checked by distance. The join
only asks whether a partner exists, so it never forms more rows than it has
candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worklens.llm.rows import content_key
from worklens.sources.tables import stored

SCOPE = 400

# Kinds in the order of the report: pattern, group whose length counts, least length.
STRONG = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
}
WEAK = {
    "secret": (r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40),
    "endpoint": (r"""https?://[^\s"'<>]+""", 0, 10),
}
KINDS = [*STRONG, *WEAK]


def _matches(text: Column, kind: str) -> Column:
    """Every match of a kind: the length of the text before it (back to the last match), its own length, and if it counts."""
    pattern, group, least = {**STRONG, **WEAK}[kind]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    part = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    zipped = F.arrays_zip(whole.alias("whole"), part.alias("part"), F.split(text, pattern).alias("gap"))
    found = F.transform(zipped, lambda hit, at: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), at.alias("at"), F.length(hit["gap"]).alias("gap"),
        F.length(hit["whole"]).alias("size"), (F.length(hit["part"]) >= least).alias("counts")))
    return F.when(text.rlike(pattern), F.filter(found, lambda hit: hit["size"].isNotNull())).otherwise(_no_matches())


def _no_matches() -> Column:
    return F.array().cast("array<struct<kind:int,at:int,gap:int,size:int,counts:boolean>>")


def _near(weak: DataFrame, parts: DataFrame, scope: int) -> DataFrame:
    """The weak spans that have a part within ``scope`` characters in the same document."""
    cell = F.floor(F.col("start") / scope)
    asked = weak.withColumn("cell", cell)
    there = parts.select(F.col("doc"), F.col("start").alias("there"), F.explode(F.array(cell - 1, cell, cell + 1)).alias("cell"))
    close = (asked["doc"] == there["doc"]) & (asked["cell"] == there["cell"]) & (F.abs(asked["start"] - there["there"]) <= scope)
    return asked.join(there, close, "left_semi").drop("cell")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """One row per row of ``docs``: the id column and ``spans``, an array of
    (start, kind, end) sorted by start and kind.

    ``kind`` is an index into ``KINDS``. Positions count code points from 0, and the
    end is exclusive. Matches of one kind never overlap; those of different kinds may.
    Null, empty and clean texts have an empty array. Repeated rows each get a row.
    """
    keyed = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        content_key(F.col(id_col), F.col(text_col)).alias("doc"))
    text = F.col("text")
    linkable = text.rlike(STRONG["access"][0])
    found = F.concat(*[_matches(text, kind) for kind in STRONG],
                     *[F.when(linkable, _matches(text, kind)).otherwise(_no_matches()) for kind in WEAK])
    hits = keyed.select("doc", F.explode(found).alias("hit")).select("doc", "hit.*").distinct()
    upto = Window.partitionBy("doc", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.col("size")).over(upto)
    spans = stored(hits.withColumn("end", end).where("counts").select(
        "doc", "kind", (F.col("end") - F.col("size")).alias("start"), "end"), "secret-spans")

    def of(*kinds: str) -> DataFrame:
        return spans.where(F.col("kind").isin([KINDS.index(k) for k in kinds]))

    secrets = _near(of("secret"), of("access"), scope)
    endpoints = _near(_near(of("endpoint"), of("access"), scope), of("assign").unionByName(secrets), scope)
    reported = of(*STRONG).unionByName(secrets).unionByName(endpoints)
    listed = reported.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    return keyed.select("id", "doc").join(listed, "doc", "left").select(
        F.col("id").alias(id_col), F.coalesce("spans", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")).alias("spans"))
