"""The operators applied to a folder of tables.

Each job takes (spark, root), reads ``<root>/<table>.parquet`` as a whole and
returns one row per document, vector or page, or per search result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.llm import bpe, inner_products, language_id, line_dedup, mixing, phrases, quality, secrets, simhash, token_files, vector_neardup, warc
from worklens.llm.samples import held_out
from worklens.sources.tables import read_raw

VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
DOCUMENT_END = 2


def vocabulary_path(name: str = VOCABULARY) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def vector_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings with a cosine of 0.95 or more: link counts, groups, and which row of a group to keep."""
    return vector_neardup.near_duplicate_vectors(read_raw(spark, root, "embeddings"))


def highest_inner_products(spark: SparkSession, root: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth id."""
    return inner_products.top_inner_products(read_raw(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model trained on three quarters of the ids."""
    docs = read_raw(spark, root, "documents")
    out = held_out(F.col("doc_id"), 4, 2)
    model = language_id.train_language_model(docs.where(~out))
    return language_id.identify_languages(docs, model).select("doc_id", out.alias("held_out"), "lang_pred", "score", "rejected")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups they form."""
    groups = simhash.simhash_groups(read_raw(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mixture of the sources by weight takes."""
    mixed = mixing.mix_sources(read_raw(spark, root, "documents").select("doc_id", "text", "source"))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def _quality_model(spark: SparkSession, root: str, docs: DataFrame) -> quality.QualityModel:
    labels = read_raw(spark, root, "labels")
    return quality.train_quality_model(docs, labels.where(~held_out(F.col("doc_id"), 5, 0)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, by a model trained on four fifths of the labels."""
    docs = read_raw(spark, root, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, _quality_model(spark, root, docs))
    return scored.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score", "predicted")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Web pages written to WARC archives and read back, repeated payloads as revisits."""
    archives = warc.write_archives(read_raw(spark, root, "pages"))
    return warc.read_archives(spark, archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text they decode to."""
    return bpe.token_digests(read_raw(spark, root, "documents"), vocabulary_path())


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in all documents: counts by kind, a digest of those found alone, and all spans."""
    found = secrets.find_secrets(read_raw(spark, root, "documents"))
    strong = len(secrets.STRONG)

    def written(spans: Column) -> Column:
        name = F.array(*map(F.lit, secrets.KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(name, s["kind"] + 1), s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, secrets.STRONG), F.sha2(written(F.filter("spans", lambda s: s["kind"] < strong)), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that an earlier document holds."""
    return line_dedup.remove_repeated_passages(read_raw(spark, root, "documents")).select("doc_id", "text", "removed_lines")


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of all documents written to files in the order of their ids and read back: where each document starts, with a checksum."""
    files = token_files.write_token_files(read_raw(spark, root, "documents"), vocabulary_path(BYTE_VOCABULARY), DOCUMENT_END)
    return token_files.read_token_files(spark, files).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 firmest phrases of two to four words in the documents of each language."""
    return phrases.mine_phrases(read_raw(spark, root, "documents"))
