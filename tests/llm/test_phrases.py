"""Phrase mining against a version that counts every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from worklens.llm import phrases
from worklens.llm.rows import distinct_parts

SCHEMA = "doc_id long, text string, lang string, phrase string, grp string"


def docs(spark, rows):
    """Documents with two extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, text, lang, "p", "g") for i, (text, lang) in enumerate(rows)], SCHEMA)


def mined(rows, least, top):
    """All phrases of all texts counted one by one."""
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        plain = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", plain):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 5):
                counts[lang].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, known in counts.items():
        kept = []
        frequent = {phrase: a for phrase, a in known.items() if len(phrase) > 1 and a >= least}
        inside = Counter()
        for phrase, a in frequent.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    inside[phrase[i:i + size]] = max(inside[phrase[i:i + size]], a)
        for phrase, a in frequent.items():
            if 100 * inside[phrase] >= 80 * a:
                continue
            score, _, left, right = min((2_000_000 * a // (known[phrase[:k]] + known[phrase[k:]]), k, known[phrase[:k]], known[phrase[k:]])
                                        for k in range(1, len(phrase)))
            kept.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, rank, phrase.decode(), -a, left, right, words[lang], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


def test_phrases_equal_those_counted_one_by_one(spark):
    rng = random.Random(3)
    words = ["a", "B", "b", "c", "new", "York", "city", "é", "É", "\x00", "x y", "漢字", "d-e", "'s"]
    marks = [" ", " ", " ", " ", "  ", "\t", ". ", ", ", "\n", "\x0b", "!", " ;"]

    def text():
        return "".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randint(0, 60))) + rng.choice(["New York City", "", "."])

    rows = [(text(), rng.choice(["en", "en", "fr", None, "und", ""])) for _ in range(300)] + [(None, "en"), ("", None), ("of the " * 30_000, "de")]
    for least, top in ((3, 2000), (20, 25)):
        got = phrases.mine_phrases(docs(spark, rows).repartition(5), least=least, top=top)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, got.collect())) == mined(rows, least, top)


def test_no_documents_give_no_phrases(spark):
    assert phrases.mine_phrases(docs(spark, [])).count() == 0


def test_full_tiles_and_sparse_pairs_are_counted_alike():
    rng = np.random.default_rng(1)
    left, right = (np.minimum(rng.zipf(1.3, 400_000), 3000) - 1 for _ in range(2))
    keys, counts = phrases.count_pairs(left, right, 3000)
    expected = np.unique(left * 3000 + right, return_counts=True)
    assert (keys == expected[0]).all() and (counts == expected[1]).all()
    assert not len(phrases.count_pairs(left[:0], right[:0], 0)[0])


def test_portions_of_any_size_give_the_same_counts(spark, monkeypatch):
    rows = [(f"one two three four {i % 7} five six", "en") for i in range(200)]
    whole = phrases.mine_phrases(docs(spark, rows)).collect()
    monkeypatch.setattr(phrases, "PORTION_BYTES", 100)
    assert phrases.mine_phrases(docs(spark, rows)).collect() == whole and len(whole) > 1


def test_distinct_parts_are_numbered_by_first_occurrence():
    numbers, parts = distinct_parts(b"b a  b c a", b" ")
    assert (numbers.tolist(), parts) == ([0, 1, 2, 0, 3, 1], [b"b", b"a", b"", b"c"])
    numbers, parts = distinct_parts(b"", b" ")
    assert (numbers.tolist(), parts) == ([0], [b""])
