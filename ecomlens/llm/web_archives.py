"""Web archives (WARC) compressed with Zstandard, one frame per record.

An archive starts with a skippable frame that holds the compression dictionary; every record
follows as a frame of its own, so a reader can decode record by record in bounded memory.
Repeated payloads are stored once: the other records are revisits that refer to it.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecomlens.llm.tables import new_folder, saved

# Number that opens the skippable frame with the dictionary, and that of a plain frame.
DICTIONARY_FRAME = 0x184D2A5D
FRAME = b"\x28\xb5\x2f\xfd"

# Payload bytes below which a repeated payload is stored again.
LEAST_REVISIT_BYTES = 1000
# Bytes of records in one archive file, and of its first records that serve as its dictionary.
FILE_BYTES = 256 << 20
DICTIONARY_BYTES = 64 << 10
# Records are read from files in pieces of this size.
READ_BYTES = 1 << 20

RECORD = "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string"


class BadRecord(ValueError):
    """A record whose headers, lengths or digest do not agree."""


def _one_line(value: str | None) -> str:
    return " ".join((value or "").split())


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def encode_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record with the HTTP response header in its block; a revisit leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_record_id(page_id)}",
             f"WARC-Date: {date}", f"WARC-Target-URI: {_one_line(url)}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {_record_id(refers_to)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(head: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    pairs = [line.partition(":") for line in lines]
    if any(not colon for _, colon, _ in pairs):
        raise BadRecord("a header line has no colon")
    return first, {name.strip().lower(): value.strip() for name, _, value in pairs}


def decode_record(record: bytes) -> tuple:
    """The fields of RECORD; raises BadRecord if a header is missing, a length is wrong or the
    payload does not have the stated digest."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, fields = _headers(head)
    if not gap or not version.startswith("WARC/1."):
        raise BadRecord("no WARC header")
    try:
        kind, length, digest = fields["warc-type"], int(fields["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
        if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
            raise BadRecord("the block's length differs from Content-Length")
        http, gap, payload = rest[:length].partition(b"\r\n\r\n")
        size = int(_headers(http)[1]["content-length"])
        page = _page_of(fields["warc-record-id"])
    except KeyError as missing:
        raise BadRecord(f"no header {missing}") from None
    if kind == "revisit":
        if payload:
            raise BadRecord("a revisit has a payload")
        return page, fields["warc-target-uri"], kind, _page_of(fields["warc-refers-to"]), None, size, digest
    if len(payload) != size or hashlib.sha1(payload).hexdigest() != digest:
        raise BadRecord("the payload differs from its length or digest")
    return page, fields["warc-target-uri"], kind, None, payload, size, digest


def _open(path: str):
    """The file system and the path in it of a path or URI."""
    return pa.fs.FileSystem.from_uri(path if "://" in path else path.removeprefix("file:"))


def read_records(stream) -> Iterator[bytes]:
    """The records of one archive, decoded frame by frame."""
    head = stream.read(8)
    dictionary, data = None, head
    if len(head) == 8 and struct.unpack("<I", head[:4])[0] == DICTIONARY_FRAME:
        content = stream.read(struct.unpack("<I", head[4:])[0])
        if content[:4] == FRAME:  # the dictionary may itself be compressed
            content = zstandard.ZstdDecompressor().decompress(content)
        dictionary, data = zstandard.ZstdCompressionDict(content), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    frame, parts = decompressor.decompressobj(), []
    while data or (data := stream.read(READ_BYTES)):
        parts.append(frame.decompress(data))
        data = frame.unused_data if frame.eof else b""
        if frame.eof:
            yield b"".join(parts)
            frame, parts = decompressor.decompressobj(), []
    if any(parts):
        raise BadRecord("the last frame is cut off")


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives under ``folder``; returns their paths.

    Of pages with equal payloads of at least ``least_revisit_bytes``, the one with the largest
    page_id is stored as a response and the others as revisits of it. Payloads are the html in
    UTF-8; a null is an empty payload. Rows that repeat the largest page_id are all responses,
    and so are rows without a page_id. Each task writes files under names of its own, and only
    the files of finished tasks are returned, so a repeated task leaves no double records.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    digests = rows.select("page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("bytes"))
    largest = (digests.filter(F.col("bytes") >= least_revisit_bytes).groupBy("digest")
                      .agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
                      .filter("least < refers_to").select("digest", "refers_to"))
    rows = rows.withColumn("sha1", F.sha1("payload")).join(largest, F.col("sha1") == F.col("digest"), "left")
    rows = rows.select("page_id", "url", "payload", "sha1", "refers_to", F.coalesce(F.col("page_id") < F.col("refers_to"), F.lit(False)).alias("revisit"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, out, written, compressor = [], None, 0, None
        store, base = _open(folder)

        def start(first: list[bytes]) -> None:
            nonlocal out, written, compressor
            content = b"".join(first)[:DICTIONARY_BYTES]
            name = f"pages-{uuid.uuid4().hex}.warc.zst"
            store.create_dir(base, recursive=True)
            out, written = store.open_output_stream(f"{base}/{name}", compression=None), 0
            paths.append(f"{folder}/{name}")
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
            packed = zstandard.ZstdCompressor(level=9).compress(content)
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed)

        for batch in batches:
            records = [encode_record(page, url, data, sha1, refers, revisit, date)
                       for page, url, data, sha1, refers, revisit in zip(*(c.to_pylist() for c in batch.columns))]
            for k, record in enumerate(records):
                if out is None:
                    start(records[k:k + 32])
                out.write(compressor.compress(record))
                written += len(record)
                if written >= FILE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.record_batch([pa.array(paths, pa.string())], ["path"])

    return saved(rows.mapInArrow(run, "path string"), "archive-paths")


def read_archives(paths: DataFrame) -> DataFrame:
    """All records of the archives in ``paths`` (column ``path``), with the fields of RECORD.

    Headers, lengths and digests are checked; a record that fails stops the job with
    BadRecord. Files are spread over tasks and decoded record by record. No paths give no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, name = _open(path)
            rows, size = [], 0
            with store.open_input_stream(name, compression=None) as stream:
                for record in read_records(stream):
                    rows.append(decode_record(record))
                    size += len(record)
                    if size >= 8 * READ_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
            if rows:
                yield batch_of(rows)

    parts = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return paths.select("path").repartition(parts).mapInArrow(run, RECORD)


def archive_and_verify(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in the shared folder and return the records as read back."""
    return read_archives(write_archives(pages, new_folder(spark, "archives")))
