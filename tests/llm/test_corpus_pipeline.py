"""Each pipeline stage, and all together, on small documents with odd rows and columns named like the operators' own."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, known_id string, n string, score string, "
          "predicted string, size string, copies string, row string, fingerprint string")
WORDS = "river stone window garden letter morning quiet harbour yellow simple market winter travel number silver".split()


def page(rng, lines=12):
    return "\n".join(" ".join(rng.choices(WORDS, k=10)).capitalize() + "." for _ in range(lines))


def spoilt(text):
    return text.upper().replace(" ", "!!! ")


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(8)
    texts = {i: page(rng) for i in range(300)}
    texts |= {i: spoilt(texts[i]) for i in range(0, 300, 3)}
    shared = page(rng, 7)
    texts |= {i: texts[i] + "\n" + shared for i in (10, 13, 16)}  # 70 words that three documents share
    texts |= {301: texts[1], 302: texts[2] + " One more word.", 303: None, 304: "", 305: page(rng, 3000)}
    rows = [(i, text, "en", rng.choice(["a", "b", None]), len(text or ""), *"abcdefgh") for i, text in texts.items()]
    return [*rows, rows[4], (None, page(rng), None, None, None, *[None] * 8)], shared


@pytest.fixture(scope="module")
def root(spark, documents):
    from worklens.session import fresh_location

    path = fresh_location(spark, "test")
    spark.createDataFrame(documents[0], SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 3 != 0)) for i in range(300)] + [(303, None), (9999, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_quality_stage_rejects_spoilt_texts_only(spark, documents, root):
    docs = spark.createDataFrame(documents[0], SCHEMA)
    kept = pipeline.keep_good_quality(spark, docs, root)
    rows = kept.collect()
    assert kept.columns == docs.columns and {r.score for r in rows if r.doc_id is not None} == {"c"}
    ids = {r.doc_id for r in rows}
    assert len(ids & set(range(0, 300, 3))) <= 2 and len(ids & {i for i in range(300) if i % 3}) >= 198


def test_passages_stay_once_and_near_copies_go(spark, documents, root):
    rows, shared = documents
    docs = spark.createDataFrame(rows, SCHEMA)
    cut = pipeline.cut_repeated_passages(spark, docs, root)
    texts = {r.doc_id: r for r in cut.collect()}
    assert cut.columns == docs.columns and cut.count() == len(rows)
    assert [i for i, r in texts.items() if r.text and shared in r.text] == [10]
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in texts.values())
    kept = pipeline.keep_one_of_near_copies(spark, docs, root)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns and len(ids) == len(set(ids))
    assert {1, 2, 303, 305} <= set(ids) and not {301, 304} & set(ids)


def test_mixture_repeats_whole_rows(spark, documents, root):
    docs = spark.createDataFrame(documents[0], SCHEMA)
    mixed = pipeline.mix_to_weights(spark, docs, root)
    assert mixed.columns == docs.columns and {r.size for r in mixed.collect()} <= {"e", "d", None}


def test_all_stages_in_turn(spark, root):
    tokens = pipeline.run(spark, root)
    assert {"doc_id", "token_ids", "decoded"} == set(tokens.columns)
    assert tokens.where("size(token_ids) > 0").count() > 150


def test_stages_on_an_empty_table(spark, root):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, root).count() == 0
