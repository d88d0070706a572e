"""Line dedup, SimHash, mixing, secrets and BPE on small rows, against brute force or an exact round trip."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from worklens.llm import bpe, line_dedup, mixing, secrets, simhash

SCHEMA = "doc_id long, text string, lang string, source string, row string, doc string"


def docs(spark, rows):
    """Documents with two extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, "en", source, "r", "d") for i, text, source in rows], SCHEMA)


ODD = [(1, None, "a"), (2, "", None), (3, " \n\t", "a"), (3, " \n\t", "a"), (4, "one two three four five", "b"),
       (5, "one two three four five", "b"), (None, "one two three four five", None), (6, "x " * 40_000, "b")]


def without_repeats(rows, least):
    """The words left when every run of ``least`` words that occurs at an earlier place is cut, trying all runs."""
    seen, out = set(), {}
    for key, text in sorted(rows):
        words, gone = text.split(), set()
        for i in range(len(words) - least + 1):
            run = tuple(words[i:i + least])
            if run in seen:
                gone.update(range(i, i + least))
            seen.add(run)
        out[key] = [word for at, word in enumerate(words) if at not in gone]
    return out


def test_repeated_passages_are_those_found_by_trying_all_runs(spark):
    rng = random.Random(4)
    lines = ["a b", "c", "d e f", " c ", "", "g h", "i"]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(0, 9)))) for i in range(60)]
    got = line_dedup.remove_repeated_passages(docs(spark, [(i, text, "a") for i, text in rows]), min_words=5)
    assert {r.doc_id: r.text.split() for r in got.collect()} == without_repeats(rows, 5)


@pytest.mark.parametrize("least", [1, 2, 13, 50])
def test_repeats_of_any_length_are_found_in_varied_and_monotonous_text(spark, least):
    rng = random.Random(least)
    words = [f"w{i}" for i in range(300)]
    parts = [rng.choices(words, k=rng.randint(20, 120)) for _ in range(12)] + [["x"] * 130, ["x", "y"] * 70, words[:3] * 40]
    rows = [(i, " ".join(word for _ in range(rng.randint(0, 5)) for word in [*rng.choices(words, k=rng.randint(0, 9)), *rng.choice(parts)[rng.randint(0, 30):]]))
            for i in range(80)]
    got = line_dedup.remove_repeated_passages(docs(spark, [(i, text, "a") for i, text in rows]), min_words=least)
    assert {r.doc_id: r.text.split() for r in got.collect()} == without_repeats(rows, least)


def test_passages_inside_longer_lines_are_cut(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(1, f"first {passage} end\nmore", "a"), (2, f"top\nother  start {passage} other end \n", "a"), (3, f" {passage}\n\nlast", "a"),
            (4, "a b " * 26, "a")]
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_repeated_passages(docs(spark, rows)).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("top\nother  start other end \n", 0), 3: ("last", 2), 4: ("a b", 0)}


def test_any_ascii_white_space_separates_the_words_of_a_passage(spark):
    words = [f"w{i}" for i in range(60)]
    mixed = "".join(word + (" ", "\t", "\n", "\v", "\f", "\r", " \r\n ")[i % 7] for i, word in enumerate(words))
    rows = [(1, " ".join(words), "a"), (2, f"\v {mixed}end", "a"), (3, "\u00a0".join(words), "a")]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(docs(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: "end", 3: rows[2][1]}


def test_line_dedup_on_odd_rows(spark):
    got = line_dedup.remove_repeated_passages(docs(spark, ODD), min_words=5)
    assert got.columns == [*SCHEMA.replace(" long", "").replace(" string", "").split(", "), "removed_lines"]
    texts = sorted((r.doc_id or 99, r.text) for r in got.collect() if r.text is not None and r.text.startswith("one"))
    assert texts == [(4, ODD[4][1])] and got.count() == len(ODD)
    assert line_dedup.remove_repeated_passages(docs(spark, [])).count() == 0


def test_close_fingerprints_are_those_of_all_pairs(spark):
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(40)}
    values |= {v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for v in values for _ in range(4)}
    signed = {v - (1 << 64) if v >> 63 else v for v in values} | {0}
    got = {(r.low, r.high) for r in simhash.close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}


def test_thresholds_cover_the_distance_at_least_cost():
    cost, chosen = simhash.allot_thresholds([[0, 1, 50, 90, 99], [0, 9, 10, 11, 99]], 4)
    assert (cost, chosen) == (12, [0, 2])


def test_one_of_each_simhash_group_stays(spark):
    groups = {(r.doc_id, r.component_id) for r in simhash.simhash_groups(docs(spark, ODD)).collect()}
    assert {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (None, 4), (6, 6)} == groups
    assert sorted(r.doc_id for r in simhash.drop_near_copies(docs(spark, ODD)).collect()) == [1, 4, 6]
    assert sorted(r.doc_id for r in simhash.drop_near_copies(docs(spark, [ODD[4], ODD[4], ODD[5]])).collect()) == [4]
    assert simhash.drop_near_copies(docs(spark, [])).count() == 0


def test_sources_come_near_their_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * int(rng.paretovariate(1) * 20), rng.choice(["a", "a", "a", "b", "c", "d", None])) for i in range(900)]
    mixed = mixing.mix_sources(docs(spark, rows)).selectExpr("row.source", "size", "source_size", "target", "copies").collect()
    again = mixing.mix_sources(docs(spark, rows)).selectExpr("row.source", "size", "source_size", "target", "copies").collect()
    assert sorted(map(str, mixed)) == sorted(map(str, again)) and len(mixed) == 900
    targets = {r.source: r.target for r in mixed}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r["size"] for r in mixed))
    for source, target in targets.items():
        own = [r for r in mixed if r.source == source]
        assert target <= 2 * own[0].source_size and all(0 <= r.copies <= 2 for r in own)
        # Copies are whole documents, so the largest one limits how near a small source can come.
        assert abs(sum(r["size"] * r.copies for r in own) - target) <= max(0.02 * target, max(r["size"] for r in own) / 2)


def test_mixing_odd_rows(spark):
    assert mixing.mix_sources(docs(spark, ODD)).count() == len(ODD)
    assert mixing.mix_sources(docs(spark, ODD[:3])).selectExpr("sum(copies)").first()[0] == 3
    assert mixing.mix_sources(docs(spark, [])).count() == 0


def test_weak_secrets_need_their_other_parts(spark):
    # Credentials made up for the test.
    access, bare = "AKIA" + "Q7" * 8, "aB3" * 13 + "x"
    texts = [f"é {access} then {bare} at https://store.invalid/x", f"{bare} at https://store.invalid/x",
             f"{access} {'- ' * 400}{bare}", "Token: 'abcdefgh' password=short " + "0f" * 16, None, ""]
    got = {r.doc_id: [(secrets.KINDS[s.kind], s.start, s.end) for s in r.spans]
           for r in secrets.find_secrets(docs(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()}
    assert got == {0: [("access", 2, 22), ("secret", 28, 68), ("endpoint", 72, 95)], 1: [], 2: [("access", 0, 20)],
                   3: [("assign", 0, 16), ("hex", 33, 65)], 4: [], 5: []}
    assert secrets.find_secrets(docs(spark, [])).count() == 0


def test_secrets_right_after_an_equals_sign_are_found(spark):
    # Credentials made up for the test, as environment files and shell exports write them.
    access, bare = "AKIA" + "Q7" * 8, "aB3" * 13 + "x"
    text = f"AWS_ACCESS_KEY_ID={access}\nexport AWS_SECRET_ACCESS_KEY={bare}\nURL=https://store.invalid/x"
    spans = secrets.find_secrets(docs(spark, [(1, text, "a")])).first().spans
    assert [(secrets.KINDS[s.kind], text[s.start:s.end]) for s in spans] == [
        ("access", access), ("secret", bare), ("endpoint", "https://store.invalid/x")]


def test_tokens_equal_those_of_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(9)
    letters = list("aabcdeehilmnoprstu'  \n") + ["é", "é", "Σ", "ΟΔΟΣ ", "İ", "ß", "漢", "👍🏽", "1", "2½", "!!", "<|endoftext|>", " ", "\x1c", "'S", "_"]
    texts = ["", None, "aaaaaaaaaaaaaaaaaaaa hahahahahahaha", "<|startoftext|>Hello World's end<|endoftext|>"] + [
        "".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(400)]
    got = {r.doc_id: r for r in bpe.encode_texts(docs(spark, [(i, t, "a") for i, t in enumerate(texts)]), path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].token_ids == ids, text
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_texts(docs(spark, []), path).count() == 0
