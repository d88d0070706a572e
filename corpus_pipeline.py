"""From raw documents to training tokens, in five stages.

1. quality: documents that the quality classifier rejects go;
2. repeated passages: text that an earlier document holds is cut;
3. near copies: one document of each SimHash group stays;
4. mixture: sources are brought to their target weights; a document may go or come twice;
5. tokens: what is left is encoded.

A stage takes (spark, docs, root) and works on all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.llm import bpe, line_dedup, mixing, quality, simhash
from worklens.llm.jobs import vocabulary_path
from worklens.llm.samples import held_out
from worklens.sources.tables import read_raw, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = read_raw(spark, root, "labels")
    model = quality.train_quality_model(docs, labels.where(~held_out(F.col("doc_id"), 5, 0)))
    return quality.keep_accepted(docs, model)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without passages that occur earlier; ``n_chars`` follows the text."""
    return line_dedup.remove_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as the mixture takes it."""
    mixed = mixing.mix_sources(docs)
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    return bpe.encode_texts(docs, vocabulary_path())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", cut_repeated_passages),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("source mixing", mix_to_weights),
    ("BPE encoding", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``root``, storing the result of each."""
    docs = read_raw(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root), "stage")
    return docs
