"""Write web pages to Zstandard-compressed WARC archives and read such archives back.

An archive begins with a skippable frame that holds a compression dictionary; after it, every record is a frame
of its own. Pages with one payload are stored once: the others become revisit records that name the stored one.

Tasks read and write archives themselves, through any file system that Arrow knows. A writing task chooses new
file names, so a repeated or a lost attempt leaves files behind that no list of archives names.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorehouse.session import run_dir
from scorehouse.sources.tables import read_table

DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = 0xFD2FB528
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 20


class Record(NamedTuple):
    """A page in an archive. ``payload`` is None in a revisit, whose page is that of ``refers_to``."""

    record_id: str
    uri: str
    date: str
    digest: str
    payload_bytes: int
    payload: bytes | None
    refers_to: str | None


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _uri(text: str | None) -> str:
    """The text as it can stand in a header line."""
    return re.sub(r"[\x00-\x20<>\x7f-\xa0]", lambda m: quote(m.group()), text or "")


def encode_record(record: Record) -> bytes:
    """The record as it stands in an archive, before compression."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record.payload_bytes}\r\n\r\n"
    block = http.encode() + (record.payload or b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if record.refers_to is None else 'revisit'}", f"WARC-Record-ID: <{record.record_id}>",
             f"WARC-Date: {record.date}", f"WARC-Target-URI: {_uri(record.uri)}", f"WARC-Payload-Digest: sha1:{record.digest}"]
    if record.refers_to is not None:
        lines += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <{record.refers_to}>"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def _headers(text: bytes) -> dict[str, str]:
    pairs = [line.partition(b":") for line in text.split(b"\r\n") if line]
    if not all(colon for _, colon, _ in pairs):
        raise ValueError("a header line has no colon")
    return {name.decode().lower(): value.decode("utf-8", "surrogatepass").strip() for name, _, value in pairs}


def decode_record(data: bytes) -> Record:
    """The record in ``data``; a ValueError says what is wrong with a damaged one."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, _, fields = head.partition(b"\r\n")
    if not found or not version.startswith(b"WARC/1."):
        raise ValueError("not a WARC record")
    headers = _headers(fields)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length", "warc-payload-digest"} - set(headers)
    if missing:
        raise ValueError(f"headers are missing: {', '.join(sorted(missing))}")
    if int(headers["content-length"]) + 4 != len(rest) or not rest.endswith(b"\r\n\r\n"):
        raise ValueError(f"the block has {len(rest) - 4} bytes, not {headers['content-length']}")
    http, found, payload = rest[:-4].partition(b"\r\n\r\n")
    status, _, fields = http.partition(b"\r\n")
    if not found or not status.startswith(b"HTTP/"):
        raise ValueError("the block is not an HTTP response")
    size = int(_headers(fields)["content-length"])
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    if headers["warc-type"] == "revisit":
        body, refers_to = None, headers.get("warc-refers-to", "").strip("<>")
        if payload or not refers_to:
            raise ValueError("a revisit must name its record and have no payload")
    elif headers["warc-type"] == "response":
        body, refers_to = payload, None
        if len(payload) != size or payload_digest(payload) != digest:
            raise ValueError("the payload differs from its length or digest")
    else:
        raise ValueError(f"unexpected record type {headers['warc-type']!r}")
    return Record(headers["warc-record-id"].strip("<>"), headers.get("warc-target-uri", ""), headers["warc-date"], digest, size, body, refers_to)


def train_dictionary(samples: list[bytes], size: int = 64 << 10) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for records like the samples; None if they are too few to learn from."""
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8)
    except zstandard.ZstdError:
        return None


class ArchiveWriter:
    """Writes records to a stream. The dictionary is trained on the first ``sample`` bytes of them."""

    def __init__(self, out: BinaryIO, sample: int = 2 << 20, level: int = 3):
        self.out, self.sample, self.level = out, sample, level
        self.waiting: list[bytes] | None = []
        self.waiting_bytes = self.written = 0

    def add(self, record: Record) -> None:
        data = encode_record(record)
        if self.waiting is None:
            self._write(self.compressor.compress(data))
            return
        self.waiting.append(data)
        self.waiting_bytes += len(data)
        if self.waiting_bytes >= self.sample:
            self._start()

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.written += len(data)

    def _start(self) -> None:
        waiting, self.waiting = self.waiting or [], None
        trained = train_dictionary([d[:64 << 10] for d in waiting])
        if trained is not None:
            content = trained.as_bytes()
            self._write(struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content)
            trained.precompute_compress(level=self.level)
        self.compressor = zstandard.ZstdCompressor(level=self.level, dict_data=trained, write_checksum=True)
        for data in waiting:
            self._write(self.compressor.compress(data))

    def close(self) -> None:
        if self.waiting is not None:
            self._start()
        self.out.close()


def read_archive(source: BinaryIO) -> Iterator[Record]:
    """The records of an archive, one frame at a time. A damaged archive raises a ValueError."""
    data, dictionary = source.read(8), None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_MAGIC:
        size = struct.unpack("<I", data[4:])[0]
        content, data = source.read(size), b""
        if len(content) < size:
            raise ValueError("the dictionary is cut off")
        if struct.unpack("<I", content[:4])[0] == FRAME_MAGIC:
            content = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(content)).read()
        dictionary = zstandard.ZstdCompressionDict(content)
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    number = 0
    while data := data or source.read(CHUNK):
        frame, parts = decompressor.decompressobj(), []
        try:
            while not frame.eof:
                if not data:
                    raise ValueError("the frame is cut off")
                parts.append(frame.decompress(data))
                data = frame.unused_data if frame.eof else source.read(CHUNK)
            yield decode_record(b"".join(parts))
        except (ValueError, zstandard.ZstdError) as error:
            raise ValueError(f"record {number}: {error}") from error
        number += 1


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def write_archives(pages: DataFrame, folder: str, date: str, archive_bytes: int = 256 << 20) -> DataFrame:
    """Write ``pages`` to new archives in ``folder`` and return their names (``path``) and numbers of ``records``.

    ``pages`` has text columns ``record_id``, ``uri``, ``payload`` and ``refers_to``: the record that holds the same payload, or
    null for a page that is stored itself. A null payload is an empty page. ``date`` is when the pages were
    fetched. A task starts another archive once one has ``archive_bytes``.
    """
    schema = pa.schema([("path", pa.string()), ("records", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        writer, records, name = None, 0, ""

        def finished() -> pa.RecordBatch:
            writer.close()
            return pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "records": records}], schema=schema)

        for batch in batches:
            for record_id, uri, text, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if writer is None:
                    name, records = f"{uuid.uuid4().hex}.warc.zst", 0
                    writer = ArchiveWriter(system.open_output_stream(f"{root}/{name}"))
                payload = (text or "").encode("utf-8", "surrogatepass")
                writer.add(Record(record_id, uri, date, payload_digest(payload), len(payload), None if refers_to else payload, refers_to))
                records += 1
                if writer.written >= archive_bytes:
                    yield finished()
                    writer = None
        if writer is not None:
            yield finished()

    listed = f"{folder}/archives.parquet"
    pages.select("record_id", "uri", "payload", "refers_to").mapInArrow(write, "path string, records long").write.parquet(listed)
    return pages.sparkSession.read.parquet(listed)


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives named in column ``path``: ``record_id``, ``uri``, ``date``, ``digest`` (SHA-1 in base 32),
    ``payload_bytes``, ``payload`` and ``refers_to``.

    The payload of a revisit is null, as are all without ``payloads``; length and digest are those of the full page.
    Every length and digest is checked, and a damaged archive fails the job.
    """
    types = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    schema = pa.schema([(c, types.get(c, pa.string())) for c in Record._fields])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, name = _open(path)
                held, size = [], 0
                with system.open_input_stream(name) as source:
                    for record in read_archive(source):
                        held.append(record if payloads else record._replace(payload=None))
                        size += len(held[-1].payload or b"") + 500
                        if size > 16 << 20:
                            yield pa.RecordBatch.from_pylist([r._asdict() for r in held], schema=schema)
                            held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist([r._asdict() for r in held], schema=schema)

    ddl = "record_id string, uri string, date string, digest string, payload_bytes long, payload binary, refers_to string"
    # An archive is read by one task; sorted names spread evenly over as many tasks as there are archives.
    spread = archives.select("path").repartitionByRange(max(1, archives.count()), "path")
    return spread.mapInArrow(read, ddl)


def archive_pages(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z", min_bytes: int = 0) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` of all pages to archives in ``folder``, equal payloads once, and return the archives.

    Of pages with equal payloads of at least ``min_bytes`` bytes, that with the largest ``page_id`` is stored and the others
    refer to it. Pages without an id refer to one that has an id, or are stored. Rows repeated as a whole are all
    stored or all refer. Null html is an empty page.
    """
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", html.alias("payload"), F.unhex(F.sha1(html.cast("binary"))).alias("sha1"))
    copies = keyed.where(F.octet_length("payload") >= min_bytes).groupBy("sha1").agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
    # Written first, so that Spark knows its size and moves the pages only if there are too many copies to send along.
    copies.where("n > 1 and stored is not null").select("sha1", "stored").write.parquet(f"{folder}/copies.parquet")
    copies = pages.sparkSession.read.parquet(f"{folder}/copies.parquet")
    name = lambda page: F.concat(F.lit("urn:x-page:"), F.coalesce(page.cast("string"), F.lit("none")))
    refers = F.when(F.col("stored").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored")), name(F.col("stored")))
    records = keyed.join(copies, "sha1", "left").select(name(F.col("page_id")).alias("record_id"), F.col("url").alias("uri"), "payload", refers.alias("refers_to"))
    return write_archives(records, folder, date)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """All pages, written to archives and read back: length and digest of each, and the page that holds its payload."""
    records = read_archives(archive_pages(read_table(spark, base, "pages"), run_dir(spark, "archives")), payloads=False)
    page = lambda c: F.regexp_extract(c, "([0-9-]+)$", 1).try_cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
                          F.when(F.col("refers_to").isNull(), "response").otherwise("revisit").alias("record_type"), page("refers_to").alias("refers_to"))
