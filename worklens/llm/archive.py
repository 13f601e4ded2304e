"""Web archives (WARC) compressed with a dictionary of their own.

Each archive file starts with a skippable Zstandard frame that holds a dictionary built
from the archive's first records; after it, every record is a frame of its own. Spark's
text writer writes the files, so they reach any file system and survive lost tasks. It
ends each row with a line separator, and an empty skippable frame serves as that.

Of pages with the same payload, the one with the smallest id is stored as a response; the
others are revisit records that refer to it.

Defined cases: a null payload is empty. A page without an address has no target field.
Pages without an id are archived, read back without one, and are never referred to. Rows
that repeat the id and the payload of a response are responses, too.
"""

from __future__ import annotations

import hashlib
import io
import re
import struct
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.llm.common import keep, lookup

DICTIONARY_FRAME = 0x184D2A5D
# An empty skippable frame, all of whose bytes are ASCII characters.
SEPARATOR = "P*M\x18\0\0\0\0"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DICTIONARY_BYTES = 64 * 1024
SAMPLE_BYTES = 4 * 1024 * 1024
LEVEL = 3
# Up to so many revisits, a few dozen bytes each, are sent to every task.
BROADCAST_REVISITS = 100_000
RECORDS = "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string"


def record_name(page_id: object) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(name: str | None) -> str | None:
    return (name or "")[len("<urn:page:"):-1] or None


def record(page_id: object, url: str | None, payload: bytes, original: object, date: str) -> bytes:
    """One WARC record. With an ``original``, the payload is left out and referred to."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = http.encode() + (payload if original is None else b"")
    target = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "")
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": record_name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "WARC-Refers-To": "" if original is None else record_name(original),
        "WARC-Profile": "" if original is None else REVISIT,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return f"WARC/1.1\r\n{head}\r\n".encode() + body + b"\r\n\r\n"


def build_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from records, or None where they are too few or too short for one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL)
    except zstandard.ZstdError:
        return None


def frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The archive's frames: the dictionary, from the first records, then each record."""
    first, size = [], 0
    for r in records:
        first.append(r)
        size += len(r)
        if size >= SAMPLE_BYTES:
            break
    if not first:
        return
    dictionary = build_dictionary(first)
    if dictionary:
        data = dictionary.as_bytes()
        yield struct.pack("<II", DICTIONARY_FRAME, len(data)) + data
    compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary).compress
    for r in first:
        yield compress(r)
    for r in records:
        yield compress(r)


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(fields, block) of every record of an archive."""
    dictionary = None
    if len(archive) >= 8:
        magic, size = struct.unpack_from("<II", archive)
        if magic == DICTIONARY_FRAME:
            dictionary = zstandard.ZstdCompressionDict(archive[8:8 + size])
    reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(archive, read_across_frames=True)
    stream = io.BufferedReader(reader, 1 << 20)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        yield fields, block


def revisits(pages: DataFrame, id_col: str, payload_col: str, min_bytes: int) -> DataFrame:
    """(page, digest, original) of the pages whose payload a page with a smaller id has."""
    payload = F.encode(F.col(payload_col), "utf-8")
    digests = keep(pages.where(F.octet_length(payload_col) >= min_bytes)
                   .select(F.col(id_col).alias("page"), F.sha2(payload, 256).alias("digest")))
    repeated = keep(digests.groupBy("digest").agg(F.min("page").alias("original"), F.count("*").alias("pages"))
                    .where("pages > 1 and original is not null"))
    return (lookup(digests, repeated, "digest", "pages", ["page"])
            .where("page > original").select("page", "digest", "original").distinct())


def write_archives(pages: DataFrame, path: str, date: str, min_bytes: int = 100, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html") -> None:
    """Write one archive per task under ``path``. ``date`` is when the pages were fetched."""
    again = keep(revisits(pages, id_col, payload_col, min_bytes))
    small = again.count() <= BROADCAST_REVISITS
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"),
                        F.coalesce(F.encode(F.col(payload_col), "utf-8"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).join(
        F.broadcast(again) if small else again.hint("shuffle_hash"), ["page", "digest"], "left")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record(r["page"], r["url"], r["payload"], r["original"], date)
                   for batch in batches for r in batch.to_pylist())
        for some in batched(frames(records), 256):
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.binary())], ["frame"])

    (rows.select("page", "url", "payload", "original").mapInArrow(archive, "frame binary")
     .select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of all records
    under ``path``. Stored payloads are measured and hashed anew."""
    files = spark.read.format("binaryFile").load(path).select("content")

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in read_records(content.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].partition(":")[2]
                    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    if kind == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
                        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
                    rows.append((page_of(fields["WARC-Record-ID"]), size, digest, kind,
                                 page_of(fields.get("WARC-Refers-To"))))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), [pa.string(), pa.int64(), *[pa.string()] * 3])],
                        ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return files.mapInArrow(summaries, RECORDS)
