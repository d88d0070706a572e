"""BPE encoding and decoding with an index of pair occurrences.

A task gathers the distinct words of many texts and encodes them together. It
keeps, for every mergeable pair, the list of all places where the pair occurs,
and takes the pairs in ascending rank: a merge is applied to all its places at
once with array operations, and the pairs that it creates or ends are updated in
the lists. A merge is so looked up once per task, not once per word. Texts are
then put together from the encoded words.

The vocabulary is read from a ``tokenizers`` file with word-end marks, which lower
case letters and drop white space. Spark ships the file to the executors.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

WORDS_AT_ONCE = 1_000_000
DISTINCT_WORDS_AT_ONCE = 50_000


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary: printable bytes stand for themselves, the others follow from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class PairIndexBpe:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab, self.end = model["vocab"], model["end_of_word_suffix"]
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.words = regex.compile(pattern).findall
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None
        self.names = {**{i: t for t, i in vocab.items()}, **{i: t for t, i in self.special.items()}}
        letters = _byte_letters()
        self.letter_ids = np.array([vocab[c] for c in letters], np.int64)
        self.last_ids = np.array([vocab[c + self.end] for c in letters], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        base = self.base = max(self.names) + 1
        pairs = np.array([vocab[a] * base + vocab[b] for a, b in merges], np.int64)
        self.sorted_ranks = np.argsort(pairs, kind="stable")
        self.sorted_pairs = pairs[self.sorted_ranks]
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)

    def split(self, text: str) -> list[str]:
        """The text's words in order; special tokens stay whole."""
        if self.cut and any(token in text for token in self.special):
            return [word for piece in self.cut(text) for word in ([piece] if piece in self.special else self._plain(piece))]
        return self._plain(text)

    def _plain(self, text: str) -> list[str]:
        # Letters are lower-cased one by one, so a sigma at the end of a word stays an ordinary sigma.
        return self.words(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids, -1 where there is no merge."""
        key = left * self.base + right
        at = np.minimum(np.searchsorted(self.sorted_pairs, key), len(self.sorted_pairs) - 1)
        return np.where(self.sorted_pairs[at] == key, self.sorted_ranks[at], -1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the offset at which each word begins (one more at the end)."""
        raw = [word.encode("utf-8", "replace") for word in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        ends = np.cumsum(sizes)
        octets = np.frombuffer(b"".join(raw), np.uint8)
        ids = self.letter_ids[octets]
        word_of = np.repeat(np.arange(len(raw)), sizes)
        ids[ends - 1] = self.last_ids[octets[ends - 1]]
        for at, word in enumerate(words):
            if word in self.special:
                ids[ends[at] - sizes[at]:ends[at]] = -1
                ids[ends[at] - sizes[at]] = self.special[word]
        self._merge(ids, word_of)
        kept = ids >= 0
        return ids[kept], np.concatenate(([0], np.cumsum(np.bincount(word_of[kept], minlength=len(raw)))))

    def _merge(self, ids: np.ndarray, word_of: np.ndarray) -> None:
        """Apply all merges in place; a symbol that became part of its left neighbour is -1."""
        n = len(ids)
        after = np.arange(1, n + 1)
        before = np.arange(-1, n - 1)
        last = np.ones(n, bool)
        last[:-1] = word_of[1:] != word_of[:-1]
        first = np.ones(n, bool)
        first[1:] = last[:-1]
        after[last], before[first] = -1, -1
        rank = np.full(n, -1, np.int64)  # of the pair that begins at each place
        inner = np.flatnonzero(~last & (ids >= 0))
        inner = inner[ids[inner + 1] >= 0]
        rank[inner] = self._ranks(ids[inner], ids[inner + 1])
        index: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def add(places: np.ndarray) -> None:
            ranks = rank[places]
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            for r, group in zip(ranks[np.concatenate(([0], cuts))].tolist(), np.split(places, cuts)):
                if r not in index:
                    heappush(active, r)
                index[r].append(group)

        if len(start := np.flatnonzero(rank >= 0)):
            add(start)
        while active:
            r = heappop(active)
            lists = index.pop(r)
            places = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            places = places[rank[places] == r]
            if not len(places):
                continue
            # One merge per word and turn, leftmost first: what it creates may have to come before the next.
            turn = np.ones(len(places), bool)
            turn[1:] = np.diff(word_of[places]) != 0
            if not turn.all():
                index[r].append(places[~turn])
                heappush(active, r)
                places = places[turn]
            gone = after[places]
            ids[places] = self.merged[r]
            ids[gone] = -1
            rank[gone] = -1
            following = after[gone]
            after[places] = following
            has_next = following >= 0
            before[following[has_next]] = places[has_next]
            rank[places] = -1
            left = before[places]
            left = left[left >= 0]
            changed = np.concatenate((places[has_next], left))
            if len(changed):
                rank[changed] = self._ranks(ids[changed], ids[after[changed]])
                changed = changed[rank[changed] >= 0]
                if len(changed):
                    add(np.sort(changed))

    def encode(self, text: str) -> list[int]:
        words = self.split(text)
        return self.encode_words(words)[0].tolist() if words else []

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.names.__getitem__, ids))


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> PairIndexBpe:
    return PairIndexBpe(path)


def _batches(texts: Iterator[tuple[pa.RecordBatch, str | None]], bpe: PairIndexBpe) -> Iterator[tuple[list, list, list[str]]]:
    """Rows with the numbers of their words, and the distinct words, in portions that fit in memory."""
    distinct: defaultdict[str, int] = defaultdict()
    distinct.default_factory = distinct.__len__
    rows, numbers, held = [], [], 0
    for row, text in texts:
        found = np.array([distinct[word] for word in bpe.split(text or "")], np.int32)
        rows.append(row)
        numbers.append(found)
        held += len(found)
        if held > WORDS_AT_ONCE or len(distinct) > DISTINCT_WORDS_AT_ONCE:
            yield rows, numbers, list(distinct)
            distinct.clear()
            rows, numbers, held = [], [], 0
    if rows:
        yield rows, numbers, list(distinct)


def _with_tokens(docs: DataFrame, id_col: str, text_col: str, vocabulary: str, schema: str, row_of) -> DataFrame:
    """Encode each text and hand (ids, decoded parts) to ``row_of`` for the columns after the id."""
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = vocabulary.rstrip("/").rsplit("/", 1)[-1]
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(SparkFiles.get(name))
        texts = ((key.as_py(), text.as_py()) for batch in batches for key, text in zip(batch.column(0), batch.column(1)))
        for rows, numbers, words in _batches(texts, bpe):
            ids, offsets = bpe.encode_words(words) if words else (np.zeros(0, np.int64), np.zeros(1, np.int64))
            ids = ids.astype("<u4")
            cuts = offsets.tolist()
            tokens = [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
            names = list(map(bpe.names.__getitem__, ids.tolist()))
            spoken = [" ".join(names[a:b]) for a, b in zip(cuts, cuts[1:])]
            del names
            for at in range(0, len(rows), 200):
                yield row_of(rows[at:at + 200], numbers[at:at + 200], tokens, spoken)

    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, {schema}").withColumnRenamed("id", id_col)


def token_digests(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, ``n_tokens``, and SHA-256 digests of the ids and of the decoded text."""
    kind = docs.schema[id_col].dataType
    from pyspark.sql.pandas.types import to_arrow_type

    id_type = to_arrow_type(kind)

    def row_of(rows, numbers, tokens, spoken):
        counts, ids, texts = [], [], []
        for found in numbers:
            found = found.tolist()
            encoded = b"".join(map(tokens.__getitem__, found))
            counts.append(len(encoded) // 4)
            ids.append(hashlib.sha256(encoded).hexdigest())
            texts.append(hashlib.sha256(" ".join(map(spoken.__getitem__, found)).encode()).hexdigest())
        return pa.RecordBatch.from_arrays([pa.array(rows, id_type), pa.array(counts, pa.int64()), pa.array(ids), pa.array(texts)],
                                          ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _with_tokens(docs, id_col, text_col, vocabulary, "n_tokens long, ids_sha256 string, decoded_sha256 string", row_of)


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, ``token_ids`` (array of int) and ``decoded`` (their text).

    ``vocabulary`` is the path of the tokenizer file. Null and blank texts have no
    tokens and decode to an empty text. Repeated rows each get a row, and an empty
    table gives an empty table.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    id_type = to_arrow_type(docs.schema[id_col].dataType)

    def row_of(rows, numbers, tokens, spoken):
        ids = [np.frombuffer(b"".join(map(tokens.__getitem__, found.tolist())), "<u4").astype(np.int32) for found in numbers]
        texts = [" ".join(map(spoken.__getitem__, found.tolist())) for found in numbers]
        return pa.RecordBatch.from_arrays([pa.array(rows, id_type), pa.array(ids, pa.list_(pa.int32())), pa.array(texts)],
                                          ["id", "token_ids", "decoded"])

    return _with_tokens(docs, id_col, text_col, vocabulary, "token_ids array<int>, decoded string", row_of)
