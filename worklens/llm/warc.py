"""WARC archives written by Spark and read back in byte ranges.

Writing: every page becomes one WARC record in a gzip member of its own. Of the
pages with equal payloads one is stored as ``response``, and the others are short
``revisit`` records that name it. Spark's text writer stores the members, so files
appear only when a task has committed, whatever happens to executors. That writer
ends each value with a separator; a gzip member ends with a zero byte (the top byte
of its length), which is left to the separator to write.

Reading: archives are cut into byte ranges of equal size, whatever records they
hold. A task looks for the gzip magic from the start of its range, takes a place as
a record only if a WARC header can be decoded there, and from then on goes from
member to member. It owns the records that start in its range and reads the last of
them beyond its end, so each record is read exactly once.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.llm.rows import content_key
from worklens.llm.work import spread_work
from worklens.session import fresh_location
from worklens.sources.sheets import arrow_uri

LEAST_SHARED_BYTES = 100
SPLIT_BYTES = 16 << 20
_MAGIC = b"\x1f\x8b\x08"
_BLOCK = 1 << 18
_SIP = 1 << 14
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member that ends with a zero byte."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"), ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", _PROFILE)]
    fields += [("WARC-Payload-Digest", f"sha256:{digest}"), ("Content-Type", "application/http;msgtype=response"),
               ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    data = _member(head.encode("utf-8", "replace") + block + b"\r\n\r\n")
    return data if data[-1] == 0 else data + _member(b"")  # records of 16 MB and more


def write_archives(pages: DataFrame, path: str | None = None, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", date: str = "1970-01-01T00:00:00Z", least_shared: int = LEAST_SHARED_BYTES) -> str:
    """Write a record per row of ``pages`` and return the archives' folder (``path``, or a fresh one in the shared storage).

    Of rows with equal payloads of at least ``least_shared`` bytes, the one with the
    smallest id is the response, and the others refer to it, rows without an id too.
    Where none has an id, all are responses, as are rows that share the smallest id.
    Null payloads are stored as empty ones.
    """
    path = path or fresh_location(pages.sparkSession, "warc")
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    full = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    full = full.withColumn("key", content_key(F.col("id"), F.col("digest")))
    long = full.where(F.octet_length("payload") >= least_shared).select("id", "digest", "key")
    first = long.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1 AND refers_to IS NOT NULL")
    again = long.join(first, "digest").where(F.coalesce(F.col("id") != F.col("refers_to"), F.lit(True))).select("key", "refers_to").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                rows = batch.slice(at, 64).to_pylist()
                yield pa.RecordBatch.from_arrays([pa.array([record_bytes(
                    r["id"], r["url"], r["payload"], r["digest"], r["refers_to"], date)[:-1] for r in rows], pa.binary())], ["record"])

    members = full.join(again, "key", "left").select("id", "url", "payload", "digest", "refers_to").mapInArrow(run, "record binary")
    members.select(F.col("record").cast("string")).write.option("lineSep", "\0").text(path)
    return path


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines) if k}


def _decode(file: BinaryIO, at: int) -> tuple[bytes, int] | None:
    """The WARC record in the gzip member at ``at`` and the member's end, or None if there is none."""
    file.seek(at)
    unpacker, parts, read = zlib.decompressobj(31), [], 0
    try:
        while not unpacker.eof:
            data = file.read(_SIP)
            if not data:
                return None
            read += len(data)
            parts.append(unpacker.decompress(data))
            if len(parts) == 1 and parts[0] and not parts[0].startswith(b"WARC/"[:len(parts[0])]):
                return None
    except zlib.error:
        return None
    record = b"".join(parts)
    return (record, at + read - len(unpacker.unused_data)) if record.startswith(b"WARC/") else None


def records_starting_in(file: BinaryIO, start: int, end: int) -> Iterator[bytes]:
    """The records of an archive whose gzip member starts at ``start`` or later, before ``end``."""
    at = start
    while at < end:
        found = _decode(file, at)
        if found:
            yield found[0]
            at = found[1]
            continue
        file.seek(at + 1)
        block, base, at = b"", at + 1, end
        while base < end:
            more = file.read(_BLOCK)
            block += more
            place = block.find(_MAGIC)
            if place >= 0:
                at = base + place
                break
            if not more:
                break
            base, block = base + len(block) - 2, block[-2:]


def _id_in(field: str | None) -> int | None:
    digits = re.fullmatch(r"<urn:page:(-?\d+)>", field or "")
    return int(digits[1]) if digits else None


def parse_record(record: bytes) -> dict:
    """A record's page, type and payload. A revisit has the length and digest of the payload it stands for."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    return {
        "page_id": _id_in(fields.get("warc-record-id")), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
        "refers_to": _id_in(fields.get("warc-refers-to")),
        "payload_bytes": int(_fields(http)["content-length"]) if revisit else len(payload),
        "payload_digest": fields["warc-payload-digest"].partition(":")[2] if revisit else hashlib.sha256(payload).hexdigest(),
        "payload": None if revisit else payload}


def read_archives(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES, with_payload: bool = True) -> DataFrame:
    """One row per record below ``path``: ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes``, ``payload_digest`` (SHA-256, from the bytes read) and ``payload``.

    Bytes that are no WARC record, such as padding or a damaged member, are skipped. An
    archive without records gives no rows. The path must be in a store that Arrow's
    file systems open (local and shared folders, HDFS, S3, GCS).
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length").where("length > 0")
    ranges = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    arrow = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                       ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, inner = fs.FileSystem.from_uri(arrow_uri(name))
                with store.open_input_file(inner) as file:
                    rows, held = [], 0
                    for record in records_starting_in(file, start, start + split_bytes):
                        row = parse_record(record)
                        rows.append(row if with_payload else row | {"payload": None})
                        held += len(record)
                        if held > _BLOCK * 16:
                            yield pa.RecordBatch.from_pylist(rows, arrow)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, arrow)

    read = spread_work(ranges).mapInArrow(run, schema)
    return read if with_payload else read.drop("payload")
