"""Web archives of independent Zstandard frames, with access to single records.

Pages become WARC 1.1 records. Records are grouped into frames that decompress on their own; a
seek table in a skippable frame at the end of each file lists them, so any Zstandard tool
reads the whole file and a seeking reader decompresses one frame. The index table maps each
``page_id`` to file, frame and offset inside the frame.

Pages with equal payloads are stored once: the smallest ``page_id`` is the ``response`` and the
others are ``revisit`` records without a body that refer to it.

Defined cases: a null page is an empty payload; payloads below ``min_bytes`` are always stored;
rows that repeat the smallest ``page_id`` are responses too; a null ``page_id`` never is
referred to unless no other page has the payload; a null URL leaves its header out.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.files import open_folder, write_file
from fleetledger.llm.scratch import store

FRAME_BYTES = 1 << 20
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
INDEX = pa.schema([("page_id", pa.int64()), ("file", pa.string()), ("frame", pa.int32()), ("offset", pa.int64())])


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(frame: bytes, offset: int) -> tuple[dict, int]:
    """The record at an offset of a frame, and where the next one starts."""
    start = frame.index(b"\r\n\r\n", offset) + 4
    headers = dict(line.split(": ", 1) for line in frame[offset:start].decode().split("\r\n")[1:] if line)
    block = frame[start : start + int(headers["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda name: int(m[1]) if (m := re.search(r":page:(\d+|-\d+)>", headers.get(name, ""))) else None
    stored = headers["WARC-Type"] == "response"
    return {"page_id": number("WARC-Record-ID"), "url": headers.get("WARC-Target-URI"), "record_type": headers["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "payload": payload if stored else None,
            "payload_bytes": len(payload) if stored else int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": payload_digest(payload) if stored else headers["WARC-Payload-Digest"].removeprefix("sha1:"),
            }, start + len(block) + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame: compressed and decompressed size of every frame before it."""
    body = b"".join(struct.pack("<II", *sizes) for sizes in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(body)) + body


class Archive:
    """Reads frames of one file by its seek table."""

    def __init__(self, folder: str, name: str):
        system, path = open_folder(folder)
        self.file = system.open_input_file(f"{path}/{name}")
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{name} has no seek table")
        sizes = struct.iter_unpack("<II", self.file.read_at(8 * count, size - 9 - 8 * count))
        self.frames, at = [], 0
        for compressed, plain in sizes:
            self.frames.append((at, compressed, plain))
            at += compressed

    def frame(self, number: int) -> bytes:
        at, compressed, plain = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(compressed, at), max_output_size=plain)

    def records(self) -> Iterator[dict]:
        for number in range(len(self.frames)):
            frame, offset = self.frame(number), 0
            while offset < len(frame):
                record, offset = parse_record(frame, offset)
                yield record


def read_record(folder: str, file: str, frame: int, offset: int) -> dict:
    """One record by its index entry; decompresses a single frame."""
    return parse_record(Archive(folder, file).frame(frame), offset)[0]


def _write(folder: str, frame_bytes: int, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, compressor = f"{uuid.uuid4().hex}.warc.zst", zstandard.ZstdCompressor(level=3)
        index, frames, waiting = [], [], bytearray()

        def close() -> bytes:
            packed = compressor.compress(bytes(waiting))
            frames.append((len(packed), len(waiting)))
            waiting.clear()
            return packed

        def bundle():
            for batch in batches:
                for page_id, url, html, refers_to in zip(*(batch.column(k) for k in range(4))):
                    index.append((page_id.as_py(), name, len(frames), len(waiting)))
                    waiting.extend(record_bytes(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), date))
                    if len(waiting) >= frame_bytes:
                        yield close()
            if waiting:
                yield close()
            yield seek_table(frames)

        first = next(parts := bundle())
        if frames:
            write_file(folder, name, (x for some in ([first], parts) for x in some))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*index), INDEX)], schema=INDEX)
    return write


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, frame_bytes: int = FRAME_BYTES,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write all pages to ``folder``, which executors share; returns the index table."""
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.col("html").cast("string").alias("html"))
    digests = store(pages.filter(F.coalesce(F.octet_length("html"), F.lit(0)) >= min_bytes)
                    .select("page_id", F.unhex(F.sha1(F.coalesce("html", F.lit("")).cast("binary"))).alias("digest")), "digests")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    revisits = (digests.join(first, "digest").filter("page_id > refers_to")
                .select("page_id", "digest", "refers_to").distinct())
    digest = F.unhex(F.sha1(F.coalesce("html", F.lit("")).cast("binary")))
    placed = (pages.withColumn("digest", digest).join(revisits, ["page_id", "digest"], "left")
              .select("page_id", "url", "html", "refers_to"))
    return store(placed.mapInArrow(_write(folder, frame_bytes, date), "page_id long, file string, frame int, offset long"),
                 "archive-index")


def _read(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows = [{k: record[k] for k in schema.names} for record in Archive(folder, name).records()]
                yield pa.RecordBatch.from_pylist(rows, schema)
    return read


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Every record of the indexed archives, without its payload; digests are computed from what was stored."""
    files = store(index.select("file").distinct(), "archive-files")
    return files.repartition(max(1, files.count())).mapInArrow(
        _read(folder), "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
