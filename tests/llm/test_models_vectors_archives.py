"""Classifiers by held-out accuracy, vector operators by brute force, archives by an exact round trip."""

from __future__ import annotations

import gzip
import hashlib
import random
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from worklens.llm import inner_products, language_id, quality, vector_neardup, warc

SYLLABLES = {"en": ["the", "ing", "th", "er", "an"], "de": ["sch", "ung", "ein", "ch", "ü"], "fr": ["eau", "oi", "é", "que", "ai"]}


def prose(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    labels = [rng.choice(list(SYLLABLES)) for _ in range(400)]
    texts = [prose(rng, lang, rng.randint(3, 60)) for lang in labels]
    model = language_id.fit_languages(texts[:300], labels[:300])
    rows = [*enumerate(texts[300:]), (100, None), (101, ""), (102, "12 -- 3"), (103, prose(rng, "de", 300_000))]
    got = {r.doc_id: r for r in language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert np.mean([got[i].lang_pred == lang for i, lang in enumerate(labels[300:])]) > 0.97
    assert [got[i].lang_pred for i in (100, 101, 102, 103)] == ["und", "und", "und", "de"]
    assert all(0 <= r.score <= 1 for r in got.values()) and got[100].rejected and not got[103].rejected


def test_languages_without_training_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language_id.train_language_model(empty)
    assert model.predict("some text") == ("und", 0.0)
    assert language_id.identify_languages(empty, model).count() == 0


def test_quality_of_unseen_texts(spark):
    rng = random.Random(2)
    junk = [lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", "&&& "), lambda t: " ".join(w for w in t.split() for _ in range(9)),
            lambda t: t.replace(" ", " | ")]
    labels = [int(rng.random() < 0.7) for _ in range(600)]
    texts = [t if good else rng.choice(junk)(t) for good in labels for t in [prose(rng, rng.choice(list(SYLLABLES)), rng.randint(10, 90))]]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = spark.createDataFrame([(i, y) for i, y in enumerate(labels) if i < 450] + [(7000, 1), (3, None)], "doc_id long, quality int")
    model = quality.train_quality_model(table, known)
    got = {r.doc_id: r for r in quality.score_quality(table.where("doc_id >= 450"), model).collect()}
    assert np.mean([got[i].predicted == labels[i] for i in range(450, 600)]) > 0.95
    odd = quality.score_quality(spark.createDataFrame([(1, None), (2, ""), (3, "x" * 300_000)], "doc_id long, text string"), model).collect()
    assert all(0 <= r.score <= 1 for r in odd) and odd[0].score == odd[1].score
    assert quality.score_quality(table.limit(0), quality.fit_quality([], [])).count() == 0


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, keys string")


ODD = [(900, None), (901, []), (902, [0.0] * 16), (903, [None] + [1.0] * 15), (904, [float("nan")] * 16), (905, [float("inf")] * 16), (906, [1.0, 2.0])]


def test_vector_links_are_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_neardup, "BLOCK_ROWS", 20)
    rng = np.random.default_rng(3)
    data = rng.normal(size=(300, 16)).astype(np.float32)
    data[100:200] = data[0] + 0.05 * rng.normal(size=(100, 16))
    data[200:230] = data[5]
    got = {r.vec_id: r for r in vector_neardup.near_duplicate_vectors(vectors(spark, [*((i, v.tolist()) for i, v in enumerate(data)), *ODD])).collect()}
    unit = data.astype(float) / np.linalg.norm(data.astype(float), axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    links = near.sum(1) - 1
    found = np.array([got[i].n_links for i in range(300)])
    assert (found <= links).all() and found.sum() >= 0.97 * links.sum()
    assert {got[i].component_id for i in range(100, 200)} == {0} and {got[i].component_id for i in range(200, 230)} == {5}
    assert all(got[i].n_links == 0 and got[i].kept and got[i].component_id == i for i, _ in ODD)
    assert vector_neardup.near_duplicate_vectors(vectors(spark, [])).count() == 0


def test_vector_links_are_found_around_a_strong_common_direction(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(3000, 32)) / 32 ** 0.5
    data[:, 0] += 1.8
    data /= np.linalg.norm(data, axis=1)[:, None]
    turn = rng.normal(size=(1000, 32))
    turn -= (turn * data[:1000]).sum(1)[:, None] * data[:1000]
    data[1000:2000] = 0.955 * data[:1000] + (1 - 0.955 ** 2) ** 0.5 * turn / np.linalg.norm(turn, axis=1)[:, None]
    near = data @ data.T >= 0.95
    got = vector_neardup.near_duplicate_vectors(vectors(spark, [(i, v.tolist()) for i, v in enumerate(data)])).agg(F.sum("n_links")).first()[0]
    assert 0.96 * (near.sum() - len(data)) <= got <= near.sum() - len(data)


def test_highest_products_are_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "CANDIDATE_BLOCK", 100)
    monkeypatch.setattr(inner_products, "QUERY_BLOCK", 20)
    rng = np.random.default_rng(4)
    data = np.round(rng.normal(size=(400, 16)) * rng.pareto(2, size=(400, 1)), 1).astype(np.float32)
    data[50:60] = data[7]
    table = vectors(spark, [*((i, v.tolist()) for i, v in enumerate(data)), *ODD[:-1]])
    got = [(r.query_id, r.rank, r.vec_id, r.score) for r in inner_products.top_inner_products(table, F.col("vec_id") % 10 == 0).collect()]
    whole = np.floor(256 * data.astype(float)).astype(int)
    want = []
    for q in range(0, 400, 10):
        scores = whole @ whole[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:5]
        want += [(q, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    assert sorted(got) == want
    assert inner_products.top_inner_products(vectors(spark, []), F.lit(True)).count() == 0
    assert inner_products.top_inner_products(vectors(spark, [(1, [1.0]), (2, [2.0])]), F.lit(True)).count() == 2


def test_pages_come_back_from_archives_cut_anywhere(spark, scratch):
    rng = random.Random(6)
    pages = [(i, f"http://site.invalid/{i} é\n", prose(rng, "fr", rng.randint(1, 400))) for i in range(60)]
    pages += [(70, None, None), (71, "u", ""), (72, "u", "x" * 99), (73, "u", "x" * 99), (74, "u", "é" * 60), (75, "u", "é" * 60), (76, "u", "é" * 60),
              (77, "u", "".join(map(chr, rng.choices(range(32, 5000), k=400_000))))]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = warc.write_archives(table, f"{scratch}/warc")
    want = {i: (html or "").encode() for i, _, html in pages}
    for split in (1000, 1 << 24):
        got = {r.page_id: r for r in warc.read_archives(spark, path, split_bytes=split).collect()}
        assert len(got) == len(pages)
        assert {i for i, r in got.items() if r.record_type == "revisit"} == {75, 76} and got[75].refers_to == got[76].refers_to == 74
        for i, payload in want.items():
            assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
            assert got[i].payload == (None if i in (75, 76) else payload)
    files = [f for f in Path(path.removeprefix("file:")).glob("part-*") if f.stat().st_size]
    assert sum(gzip.decompress(f.read_bytes()).count(b"WARC/1.1\r\n") for f in files) == len(pages)
    assert warc.read_archives(spark, warc.write_archives(table.limit(0))).count() == 0


def test_records_of_many_megabytes_stay_valid_members():
    payload = random.Random(1).randbytes(17 << 20)
    data = warc.record_bytes(1, "u", payload, "d", None, "1970-01-01T00:00:00Z")
    assert data[-1] == 0 and payload in gzip.decompress(data)


def test_vectors_that_share_an_id_are_vectors_of_their_own(spark):
    table = vectors(spark, [(7, [1.0, 0.0]), (7, [0.0, 1.0]), (9, [2.0, 0.01]), (5, []), (8, [-3.0, -3.0])])
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in vector_neardup.near_duplicate_vectors(table).collect())
    assert got == [(5, 0, 5), (7, 0, 7), (7, 1, 7), (8, 0, 8), (9, 1, 7)]
    best = inner_products.top_inner_products(table, F.col("vec_id") == 7, k=2, scale=1).collect()
    # Each has the other as a candidate, and the empty vector scores 0.
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in best) == [(7, 1, 5, 0), (7, 1, 9, 2), (7, 2, 5, 0), (7, 2, 7, 0)]


def test_pages_without_an_id_refer_to_equal_ones(spark):
    rows = [(5, "u", "é" * 60), (None, "u", "é" * 60), (None, "u", "x" * 200), (None, "u", "x" * 200), (6, "u", "y" * 200), (6, "u", "y" * 200)]
    path = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = [(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_archives(spark, path).collect()]
    assert sorted(got, key=str) == sorted([(5, "response", None, 120), (None, "revisit", 5, 120), *[(None, "response", None, 200)] * 2,
                                           *[(6, "response", None, 200)] * 2], key=str)


def test_the_shape_of_a_word_covers_all_of_it():
    assert quality._shape("a" * 64 + "!!!!") != quality._shape("a" * 64)


def test_long_texts_take_part_in_training(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, lang, 12_000), lang) for i, lang in enumerate(["de", "fr"] * 6)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert set(language_id.train_language_model(table).languages) >= {"de", "fr"}
