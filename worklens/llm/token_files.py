"""Token ids in binary files from which any token can be read on its own.

The ids of many documents are stored one after the other as directly addressable codes. An
id is cut into chunks of eight bits, lowest first, and the chunks of each level are kept
together. A bitmap tells which ids go on to the next level, and a directory holds how many
do so before every 64th place. So the place of an id on the next level is one look into the
directory and one count of bits: a token is found without decoding those before it.

A file begins with an index of its documents. Files are written in the order of the
documents' ids, each by the task that encodes its texts, and Spark's text writer makes them
appear only when a task has committed. It ends each value with a separator, which is the
zero byte that every file ends with.
"""

from __future__ import annotations

import io
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from worklens.llm.rows import distinct_parts
from worklens.llm.work import spread_work
from worklens.session import fresh_location
from worklens.sources.sheets import arrow_uri

FILE_TOKENS = 4_000_000
_MAGIC = b"DAC1"
_HEAD = "<4sIQQQ"  # magic, task, file of the task, tokens, bytes of the index
_HEAD_BYTES = struct.calcsize(_HEAD)
_LEVEL = "<Q"  # ids on a level
_TEXTS_AT_ONCE = 1 << 20
_WORDS_KEPT = 1_000_000
_WORDS_AT_ONCE = 50
_CUT, _FIRST, _END = b"\xff", b"\xfe", b"\xfd"  # between words, before a text's first word, and for its end: no text in UTF-8 has them
_BEGINS_WORD = np.zeros(256, bool)  # bytes that never begin white space; of those that may, some are left out
for _first, _last in ((0x21, 0x7F), (0xC3, 0xE0), (0xE4, 0xF4)):
    _BEGINS_WORD[_first:_last + 1] = True
_SPACE_LETTER = "Ġ"  # stands for a space in a byte-level vocabulary


class AddressableIds:
    """A sequence of unsigned ids in levels of chunks, any of which can be read directly."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.levels = levels  # chunks, continuation bits in words of 64, number of bits set before each word

    @classmethod
    def of(cls, ids: np.ndarray) -> AddressableIds:
        levels, rest = [], ids.astype(np.uint64)
        while len(rest) or not levels:
            chunks, rest = (rest & np.uint64(255)).astype(np.uint8), rest >> np.uint64(8)
            goes_on = rest > 0
            packed = np.packbits(goes_on, bitorder="little")
            words = np.frombuffer(packed.tobytes() + bytes(-len(packed) % 8), "<u8")
            before = np.cumsum(np.bitwise_count(words), dtype=np.uint64) - np.bitwise_count(words)
            levels.append((chunks, words, before.astype("<u8")))
            rest = rest[goes_on]
        return cls(levels)

    @classmethod
    def load(cls, data: bytes) -> AddressableIds:
        """The ids that ``dump`` wrote, as views of ``data``."""
        levels, at = [], 0
        while at < len(data):
            size, = struct.unpack_from(_LEVEL, data, at)
            at += 8
            if not size and levels:
                break
            words = -(-size // 64)
            chunks = np.frombuffer(data, np.uint8, size, at)
            at += size
            levels.append((chunks, np.frombuffer(data, "<u8", words, at), np.frombuffer(data, "<u8", words, at + 8 * words)))
            at += 16 * words
        return cls(levels)

    def dump(self) -> bytes:
        """All levels, and a level without ids as the end."""
        return b"".join(part for chunks, words, before in self.levels for part in (
            struct.pack(_LEVEL, len(chunks)), chunks.tobytes(), words.tobytes(), before.tobytes())) + struct.pack(_LEVEL, 0)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def take(self, places: np.ndarray) -> np.ndarray:
        """The ids at ``places``, in that order."""
        places = np.asarray(places, np.int64)
        ids = np.zeros(len(places), np.uint64)
        asked = np.arange(len(places))
        for level, (chunks, words, before) in enumerate(self.levels):
            if not len(asked):
                break
            ids[asked] |= chunks[places].astype(np.uint64) << np.uint64(8 * level)
            word, bit = places >> 6, (places & 63).astype(np.uint64)
            held = words[word]
            goes_on = (held >> bit) & np.uint64(1) == 1
            earlier = np.bitwise_count(held & ((np.uint64(1) << bit) - np.uint64(1)))
            places, asked = (before[word] + earlier).astype(np.int64)[goes_on], asked[goes_on]
        return ids

    def __getitem__(self, place: int) -> int:
        return int(self.take(np.array([place]))[0])


class _ByWords:
    """A byte-level tokenizer of the library that encodes each distinct word once.

    The tokenizer never joins a space that a character follows to what stands before it, so texts can be cut there. Texts
    that name a special token, which also changes how the space around it is read, are encoded as a whole.
    """

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [token.content.encode() for token in self.library.get_added_tokens_decoder().values()]
        self.alone = re.compile(b"|".join([b" ", _FIRST, *map(re.escape, self.special)])).search
        vocabulary = self.library.get_vocab()
        self.begins = np.zeros(max(vocabulary.values(), default=0) + 1, bool)  # tokens that begin with a space
        self.begins[[i for token, i in vocabulary.items() if token.startswith(_SPACE_LETTER)]] = True
        self.end_id = end_id
        self._forget()

    def _forget(self) -> None:
        self.numbers = {_END: 0}
        self.ids, self.starts = np.array([self.end_id], np.uint32), np.array([0, 1])

    def _one_by_one(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        texts = [(word[1:] if word.startswith(_FIRST) else b" " + word).decode() for word in words]
        found = [encoding.ids for encoding in self.library.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def _encoded(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has."""
        if not any(map(self.alone, words)):
            # Each word begins with its only space, so many can be encoded at once, which is quicker.
            ids = np.array(self.library.encode_batch_fast([(b" " + b" ".join(words)).decode()], add_special_tokens=False)[0].ids, np.uint32)
            begins = np.flatnonzero(self.begins[ids])
            if len(begins) == len(words):
                return ids, np.diff(begins, append=len(ids))
        return self._one_by_one(words)

    def _marked(self, text: str) -> bytes:
        """The text with ``_CUT`` in place of each space at which it can be cut."""
        data = text.encode()
        if any(token in data for token in self.special):
            return data
        octets = np.frombuffer(data, np.uint8).copy()
        octets[:-1][(octets[:-1] == 32) & _BEGINS_WORD[octets[1:]]] = _CUT[0]
        return octets.tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, and the end id after them."""
        if len(self.numbers) > _WORDS_KEPT:
            self._forget()
        found, words = distinct_parts(_CUT.join(part for text in texts for part in (_FIRST + self._marked(text), _END)), _CUT)
        numbers = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        unknown = sorted(np.flatnonzero(numbers < 0).tolist(), key=lambda at: self.alone(words[at]) is not None)
        new = [words[at] for at in unknown]
        numbers[unknown] = np.arange(len(self.numbers), len(self.numbers) + len(new))
        self.numbers.update(zip(new, numbers[unknown].tolist()))
        tokens, starts = [self.ids], [self.starts]
        for some in (new[i:i + _WORDS_AT_ONCE] for i in range(0, len(new), _WORDS_AT_ONCE)):
            ids, sizes = self._encoded(some)
            tokens.append(ids)
            starts.append(starts[-1][-1] + np.cumsum(sizes))
        self.ids, self.starts = np.concatenate(tokens), np.concatenate(starts)
        at = numbers[found]
        lengths = self.starts[at + 1] - self.starts[at]
        ends = np.cumsum(lengths)
        tokens = self.ids[np.repeat(self.starts[at] - ends + lengths, lengths) + np.arange(ends[-1])]
        return np.split(tokens, ends[at == 0][:-1])


@lru_cache(maxsize=1)
def _tokenizer(path: str, end_id: int) -> _ByWords:
    return _ByWords(path, end_id)


def _encoded(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Document ids and the token ids of their texts, some documents at a time."""
    tokenizer = _tokenizer(path, end_id)
    for batch in batches:
        keys, texts = batch.column(0), batch.column(1)
        start = 0
        while start < batch.num_rows:
            some, held = [], 0
            while start + len(some) < batch.num_rows and held < _TEXTS_AT_ONCE:
                some.append(texts[start + len(some)].as_py() or "")
                held += len(some[-1])
            yield keys.slice(start, len(some)), tokenizer.encode(some)
            start += len(some)


def _file(task: int, number: int, keys: list[pa.Array], tokens: list[np.ndarray]) -> bytes:
    sizes = pa.array(np.fromiter(map(len, tokens), np.int64, len(tokens)))
    index = pa.RecordBatch.from_arrays([pa.concat_arrays(keys), sizes], ["id", "n_tokens"])
    buffer = io.BytesIO()
    with pa.ipc.new_stream(buffer, index.schema) as writer:
        writer.write_batch(index)
    ids = np.concatenate(tokens)
    return struct.pack(_HEAD, _MAGIC, task, number, len(ids), buffer.tell()) + buffer.getvalue() + AddressableIds.of(ids).dump()


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int, path: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text", file_tokens: int = FILE_TOKENS) -> str:
    """Encode all texts and write their ids in ascending order of ``id_col``; return the files' folder (``path``, or a fresh one in the shared storage).

    ``vocabulary`` is the path of a ``tokenizers`` file. Each document's ids end with ``end_id``, which is all that a null
    or empty text has. A file is closed after the document with which it reaches ``file_tokens``. Rows without an id come
    first, and rows that share an id are ordered by their text. An empty table gives no files with documents.
    """
    path = path or fresh_location(docs.sparkSession, "tokens")
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = vocabulary.rstrip("/").rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, held = TaskContext.get().partitionId(), 0, 0
        keys, tokens = [], []
        for some, found in _encoded(batches, SparkFiles.get(name), end_id):
            begin = 0
            for at, ids in enumerate(found, 1):
                tokens.append(ids)
                held += len(ids)
                if held >= file_tokens or at == len(found):
                    keys.append(some.slice(begin, at - begin))
                    begin = at
                if held >= file_tokens:
                    yield pa.RecordBatch.from_arrays([pa.array([_file(task, number, keys, tokens)[:-1]])], ["data"])
                    keys, tokens, held, number = [], [], 0, number + 1
        if tokens:
            yield pa.RecordBatch.from_arrays([pa.array([_file(task, number, keys, tokens)[:-1]])], ["data"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    order = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    texts.repartitionByRange(*order).sortWithinPartitions(*order, "text").mapInArrow(run, "data binary") \
        .select(F.col("data").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(path)
    return path


def _open(name: str):
    store, inner = fs.FileSystem.from_uri(arrow_uri(name))
    return store.open_input_file(inner)


def _directory(spark: SparkSession, path: str) -> DataFrame:
    """The files below ``path`` with the number of tokens in all files before each; only their heads are read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).where(f"length >= {_HEAD_BYTES}").select("path")

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name in batch.column(0).to_pylist():
                with _open(name) as file:
                    magic, task, number, tokens, _ = struct.unpack(_HEAD, file.read(_HEAD_BYTES))
                if magic == _MAGIC:
                    rows.append((name, task, number, tokens))
            names, *numbers = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array(n, pa.int64()) for n in numbers)], ["path", "task", "number", "tokens"])

    # One row a file: a window over all of them stays small.
    earlier = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    return spread_work(files).mapInArrow(heads, "path string, task long, number long, tokens long").select(
        "path", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"))


def read_token_files(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """One row per document of the files that ``write_token_files`` wrote below ``path``: ``id``, ``start`` (tokens of all
    documents before it), ``n_tokens`` and ``tokens``, its ids as little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with _open(name) as file:
                    *_, size = struct.unpack(_HEAD, file.read(_HEAD_BYTES))
                    index = pa.ipc.open_stream(file.read(size)).read_all().combine_chunks()
                    ids = AddressableIds.load(file.read())
                sizes = index.column("n_tokens").to_numpy()
                ends = np.cumsum(sizes)
                for at in range(0, len(sizes), 200):
                    some = slice(at, at + 200)
                    first = int(ends[at] - sizes[at])
                    found = ids.take(np.arange(first, ends[some][-1])).astype("<u4")
                    tokens = [found[end - n - first:end - first].tobytes() for n, end in zip(sizes[some].tolist(), ends[some].tolist())]
                    yield pa.RecordBatch.from_arrays([index.column("id").slice(at, 200).combine_chunks(), pa.array(start + ends[some] - sizes[some]),
                                                      pa.array(sizes[some]), pa.array(tokens, pa.binary())], ["id", "start", "n_tokens", "tokens"])

    return spread_work(_directory(spark, path)).mapInArrow(run, f"id {id_type}, start long, n_tokens long, tokens binary")
