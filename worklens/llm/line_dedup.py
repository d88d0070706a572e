"""Removal of passages that repeat an earlier passage, word by word.

A passage is a run of ``min_words`` words or more, wherever it stands in its lines.
Each place in a text starts a window of that many words. The steps:

1. cut texts into short lines after words whose hash meets a fixed rule, so that equal
   text is cut alike wherever it stands, and hash the words up to the end of each line.
   The smallest hash in a window is its fingerprint (winnowing). Two equal windows
   always have the same fingerprint, and neighbouring windows mostly share one;
2. join on fingerprints that occur at more than one place. Text that repeats nowhere
   leaves the job here;
3. extend the matches both ways: a span is all windows around one place that have its
   fingerprint. A span that equals an earlier one repeats as a whole. Where different
   spans share a fingerprint, as at the ends of a passage, the first of each content is
   compared window by window;
4. merge the windows that have an earlier equal into runs, and cut those words out of
   the texts.

Everything is a grouped minimum, a count or an equi-join on a hash, so a
passage found in a third of all documents is combined before it is shuffled,
and its join can be split. No pair of documents is ever formed. Only texts that a
join concerns are shuffled; tasks tell them by a bitmap of fixed size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.llm.rows import WORD, content_key, word_count
from worklens.sources.tables import stored

MIN_WORDS = 50
LINE_WORDS = 8  # on average, a power of two
HASHED_WORDS = 12
NEAR_LINES = 6  # looked at first on either side of a line; more are only if they share its windows
FILTER_BITS = 1 << 26
CODE_BYTES = 16
SPACE = r"[\x20\x09-\x0D]"


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once a row, however often ``body`` reads it."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    """The words of a text. Splitting at a fixed character takes less time than matching a pattern."""
    for space in "\t\n\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _word_hashes(text: Column) -> Column:
    return F.transform(_words(text), lambda word: F.xxhash64(word))


def _word_codes(text: Column) -> Column:
    """Hashes of all words in one binary value, ``CODE_BYTES`` each, so that those of a run of words are cut out at once."""
    return F.array_join(F.transform(_words(text), lambda word: F.hex(F.xxhash64(word).bitwiseOR(-1 << 63))), "").cast("binary")


def _lines(words: Column, hashed: int, longest: int) -> Column:
    """Where lines end (``at``), each with the first of the words that tell so (``since``) and the hash of its last ``hashed`` words.

    A line ends after a word whose hash meets the rule, and after each word that ``longest`` words without such a one lead up to.
    """
    ruled = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda at: F.get(words, at).bitwiseAND(LINE_WORDS - 1) == 0)

    def line(end: Column, told_by: int) -> Column:
        told = F.slice(words, F.greatest(end - hashed + 2, F.lit(1)), hashed)
        return F.struct(end.alias("at"), (end - told_by + 1).alias("since"), F.xxhash64(told).alias("print"))

    def all_ends(ruled: Column) -> Column:
        def since_last(end: Column, at: Column) -> Column:
            begin = F.coalesce(F.get(ruled, at - 1), F.lit(-1)) + longest
            return F.when(begin < end, F.concat(F.transform(F.sequence(begin, end - 1), lambda forced: line(forced, longest)),
                                                F.array(line(end, hashed)))).otherwise(F.array(line(end, hashed)))
        return F.filter(F.flatten(F.transform(ruled, since_last)), lambda line: (line["since"] >= 0) & (line["at"] < F.size(words)))

    return _once(F.concat(ruled, F.array(F.size(words))), all_ends)


def _spans(text: Column, min_words: int) -> Column:
    """The spans of a text of ``min_words`` words or more: fingerprint, first and last window, and a hash of all words.

    The fingerprint of a window is the smallest hash of the lines that end in it, the first of equal ones. Equal windows
    thus have it at the same place, and no two windows of a span are equal.
    """
    hashed = min(HASHED_WORDS, (min_words + 1) // 2)
    longest = min_words - hashed + 1

    def spans(words: Column, lines: Column) -> Column:
        def nearest(own: Column, at: Column, step: int, field: str, smaller: Callable[[Column], Column]) -> Column:
            """A field of the nearest line with a smaller hash; those that share no window with ``own`` may be left out."""
            beside = [F.get(lines, at + step * n) for n in range(1, 3 * NEAR_LINES + 1)]
            start = at + 2 if step > 0 else F.greatest(at - min_words, F.lit(0)) + 1
            others = F.transform(F.filter(F.slice(lines, start, min_words), lambda line: (
                (line["at"] - own["at"]) * step > 0) & smaller(line["print"])), lambda line: line[field])
            found = F.array_min(others) if step > 0 else F.array_max(others)
            for n in range(len(beside), 0, -NEAR_LINES):  # from the farthest lines to the nearest, which are looked at first
                found = F.coalesce(*[F.when(smaller(line["print"]), line[field]) for line in beside[n - NEAR_LINES:n]],
                                   F.when(F.abs(beside[n - 1]["at"] - own["at"]) < longest, found))
            return found

        def span(own: Column, at: Column) -> Column:
            before = nearest(own, at, -1, "since", lambda value: value <= own["print"])
            after = nearest(own, at, 1, "at", lambda value: value < own["print"])
            return F.struct(own["print"].alias("print"),
                            F.greatest(own["at"] - min_words + 1, F.lit(0), before + 1).alias("first"),
                            F.least(own["since"], F.size(words) - min_words, after - min_words).alias("last"))

        found = F.filter(F.transform(lines, span), lambda span: span["first"] <= span["last"])
        return F.transform(found, lambda span: F.struct(
            span["print"].alias("print"), span["first"].alias("first"), span["last"].alias("last"),
            F.xxhash64(F.slice(words, span["first"] + 1, span["last"] - span["first"] + min_words)).alias("content")))

    return _once(_word_hashes(text), lambda words: F.when(F.size(words) >= min_words, _once(
        _lines(words, hashed, longest), lambda lines: spans(words, lines))))


def _may_be_in(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """``docs`` with ``listed``: false only if the row's ``doc`` isn't in the other table.

    The bitmap behind it has ``FILTER_BITS`` bits, however many documents there are.
    """
    slot = F.pmod(F.xxhash64("doc"), F.lit(FILTER_BITS)) + 1
    bitmap = listed.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bit = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.element_at(F.array(*[F.lit(1 << n) for n in range(8)]), (bit % 8).cast("int") + 1)) != 0
    found = docs.withColumn("bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bitmap), "bucket", "left")
    return found.select(*docs.columns, F.coalesce(is_set, F.lit(False)).alias("listed"))


def _repeated_words(docs: DataFrame, min_words: int) -> DataFrame:
    """Per document, the sorted and disjoint ranges of words that repeat an earlier passage."""
    place, mark = F.struct("order", "doc", "first"), F.xxhash64("doc", "first")
    several = F.min(mark) != F.max(mark)
    spans = stored(docs.select("doc", "order", F.explode(_spans(F.col("text"), min_words)).alias("span")).select("doc", "order", "span.*"), "passage-spans")
    shared = spans.groupBy("print").agg(several.alias("several")).where("several").select("print")
    spans = stored(spans.join(shared, "print", "left_semi"), "passage-shared")
    contents = stored(spans.groupBy("print", "content").agg(
        F.min(place).alias("low"), F.max(F.col("last") - F.col("first")).alias("more"), several.alias("several")), "passage-contents")
    whole = spans.join(contents.where("several").select("print", "content", "low"), ["print", "content"]).where(place > F.col("low"))

    differing = contents.groupBy("print").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("print")
    asked = stored(contents.join(differing, "print", "left_semi").groupBy(F.col("low.doc").alias("doc")).agg(
        F.collect_list(F.struct(F.col("low.first").alias("first"), (F.col("low.first") + F.col("more")).alias("last"))).alias("asked")), "passage-asked")
    hashed = _once(_word_codes(F.col("text")), lambda codes: F.flatten(F.transform("asked", lambda span: F.transform(
        F.sequence(span["first"], span["last"]), lambda at: F.struct(at.alias("first"), F.xxhash64(
            F.substring(codes, at * CODE_BYTES + 1, F.lit(min_words * CODE_BYTES))).alias("window"))))))
    windows = stored(_may_be_in(docs, asked).where("listed").join(asked, "doc").select(
        "doc", "order", F.explode(hashed).alias("window")).select("doc", "order", "window.*"), "passage-windows")
    originals = windows.groupBy("window").agg(F.min(place).alias("low"), several.alias("several")).where("several").select("window", "low")
    single = windows.join(originals, "window").where(place > F.col("low"))

    later = whole.select("doc", "first", "last").unionByName(single.select("doc", "first", F.col("first").alias("last")))
    # Only the first span of each content is compared by windows, and only the others repeat as a whole: ranges are disjoint.
    listed = later.groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("found"))
    begins = F.filter("found", lambda own, at: (at == 0) | (own["first"] - F.get("found", at - 1)["last"] > min_words))
    ends = F.filter("found", lambda own, at: (at == F.size("found") - 1) | (F.get("found", at + 1)["first"] - own["last"] > min_words))
    return listed.select("doc", F.zip_with(begins, ends, lambda begin, end: F.struct(
        begin["first"].alias("first"), (end["last"] + min_words - 1).alias("last"))).alias("runs"))


def _without(text: Column, runs: Column) -> Column:
    """The text without runs of words and the space before them; nor does space stay where the text's begin or end went."""
    pieces = F.regexp_extract_all(text, F.lit(f"{SPACE}*{WORD}|{SPACE}+$"), F.lit(0))
    words = word_count(text).cast("int")
    begins = F.concat(F.array(F.lit(0)), F.transform(runs, lambda run: run["last"] + 1))

    def kept(pieces: Column) -> Column:
        ends = F.concat(F.transform(runs, lambda run: run["first"]), F.array(
            F.when(F.element_at(runs, -1)["last"] == words - 1, words).otherwise(F.size(pieces))))
        return F.array_join(F.flatten(F.zip_with(begins, ends, lambda b, e: F.slice(pieces, b + 1, e - b))), "")

    left = _once(pieces, kept)
    return F.when(runs[0]["first"] == 0, F.regexp_replace(left, f"^{SPACE}+", "")).otherwise(left)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             min_words: int = MIN_WORDS) -> DataFrame:
    """All rows and columns of ``docs``, with passages that occur earlier cut from
    the texts, and ``removed_lines``: how many lines fewer a text has.

    A word goes if it is part of a run of ``min_words`` words or more that also
    occurs at an earlier place: in a document with a smaller id, or further up in
    the same document. Runs may begin and end inside lines, and the space between
    words doesn't count. The first place of each passage stays. A text that repeats
    others as a whole becomes empty.

    Rows without an id come after all others. Rows equal in id and text count as
    one document and keep equal texts. Null texts stay null; an empty table gives
    an empty table. A column of ``docs`` named ``removed_lines`` is replaced.
    """
    kept = [c for c in docs.columns if c != "removed_lines"]
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
                        content_key(F.col(id_col), F.col(text_col)).alias("doc"))
    text = F.col("row")[text_col]
    placed = keyed.select(
        "doc", F.struct(F.col("row")[id_col].isNull().alias("last"), F.col("row")[id_col].alias("id")).alias("order"), text.alias("text"))
    runs = stored(_repeated_words(placed, min_words), "passage-runs")
    flagged = _may_be_in(keyed, runs)
    cut = flagged.where("listed").join(runs, "doc", "left").select(
        "row", F.when(F.col("runs").isNotNull(), _without(text, F.col("runs"))).alias("left")).unionByName(
        flagged.where("NOT listed").select("row", F.lit(None).cast("string").alias("left")))

    def lines(of: Column) -> Column:
        return F.when(of == "", 0).otherwise(F.regexp_count(of, F.lit("\n")) + 1)

    return cut.select(
        *[(F.coalesce("left", text) if c == text_col else F.col("row")[c]).alias(c) for c in kept],
        F.when(F.col("left").isNull(), 0).otherwise(lines(text) - lines(F.col("left"))).alias("removed_lines"))
