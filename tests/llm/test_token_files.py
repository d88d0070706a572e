"""Token files: exact round trips against the tokenizer library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from worklens.llm import token_files

SCHEMA = "doc_id long, text string, tokens string, start string"


@pytest.mark.parametrize("highest", [1, 256, 70_000, 1 << 40])
def test_every_id_can_be_read_on_its_own(highest):
    ids = np.random.default_rng(5).integers(0, highest, 5000, dtype=np.uint64)
    coded = token_files.AddressableIds.load(token_files.AddressableIds.of(ids).dump())
    assert len(coded) == 5000 and [coded[i] for i in range(0, 5000, 7)] == ids[::7].tolist()
    places = np.random.default_rng(6).permutation(5000)
    assert (coded.take(places) == ids[places]).all()


def test_no_ids_and_edges_of_a_directory_word():
    for size in (0, 1, 63, 64, 65, 128):
        ids = np.arange(size, dtype=np.uint64) * 300
        coded = token_files.AddressableIds.load(token_files.AddressableIds.of(ids).dump())
        assert coded.take(np.arange(size)).tolist() == ids.tolist()


def test_files_hold_all_documents_in_order(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(8)
    texts = [None, "", "  \n", "x" * 30_000, "<|endoftext|> é 漢 👍🏽"] + [
        " ".join(rng.choices(["the", "of", "Zürich", "12", "\n", "?!"], k=rng.randint(0, 90))) for _ in range(200)]
    rows = [(i * 3, text, "t", "s") for i, text in enumerate(texts)] + [(None, "no id", "t", "s"), (9, "b", "t", "s"), (9, "b", "t", "s")]
    rng.shuffle(rows)
    folder = token_files.write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(3), path, 2, file_tokens=500)
    got = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.id for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    start, found = 0, []
    for r in got:
        ids = np.frombuffer(bytes(r.tokens), "<u4").tolist()
        assert (r.start, r.n_tokens, ids[-1]) == (start, len(ids), 2)
        start += len(ids)
        found.append((r.id or -1, ids[:-1]))
    assert sorted(found) == sorted((r[0] or -1, library.encode(r[1] or "", add_special_tokens=False).ids) for r in rows)


def test_texts_cut_into_words_give_the_tokens_of_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(7)
    parts = [" ", " ", " ", "  ", "\n", "\t", "\r\n", "\xa0", "\x1c", "\u2028", "a", "the", "'s", "'", "12", "?!", "é", "漢字", "👍🏽", "<|endoftext|>", "<|", "_"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(4000)]
    tokenizer = token_files._ByWords(path, 2)
    for at in range(0, 4000, 500):
        got = tokenizer.encode(texts[at:at + 500])
        for text, ids in zip(texts[at:at + 500], got, strict=True):
            assert ids.tolist() == [*library.encode(text, add_special_tokens=False).ids, 2], repr(text)


def test_texts_are_cut_only_before_words():
    tokenizer = token_files._ByWords(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2)
    assert tokenizer._marked("a b  c \n \u3000d é ") == b"a\xffb \xffc \n \xe3\x80\x80d\xff\xc3\xa9 "
    assert tokenizer._marked("") == b""


def test_no_documents_give_no_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = token_files.write_token_files(spark.createDataFrame([], SCHEMA), path, 2)
    assert token_files.read_token_files(spark, folder).count() == 0
