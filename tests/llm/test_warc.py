"""Archives written and read back, and damaged ones refused."""

from __future__ import annotations

import base64
import hashlib
import io
import random

import pytest
import zstandard
from pyspark.sql import functions as F

from scorehouse.llm import warc

SCHEMA = "page_id long, url string, html string, payload string, sha1 string, stored long"


def made_up_pages(n, seed=1):
    rng = random.Random(seed)
    words = ["<p>", "</p>", "naïve", "text", "\r\n\r\n", "ü", "<td>", "x" * 30]
    return [(i, f"http://example.org/{i} ü\n", " ".join(rng.choices(words, k=rng.randint(0, 300)))) for i in range(n)]


class Kept(io.BytesIO):
    def close(self):
        pass


def archive(pages):
    out = Kept()
    writer = warc.ArchiveWriter(out, sample=100_000)
    records = [warc.Record(f"urn:x:{i}", u, "2025-01-01T00:00:00Z", warc.payload_digest(h.encode()), len(h.encode()), h.encode(), None) for i, u, h in pages]
    for record in records:
        writer.add(record)
    writer.close()
    return out.getvalue(), records


def test_dictionary_comes_first_and_every_record_is_a_frame():
    data, records = archive(made_up_pages(500))
    assert int.from_bytes(data[:4], "little") == warc.DICTIONARY_MAGIC
    size = int.from_bytes(data[4:8], "little")
    got = list(warc.read_archive(io.BytesIO(data)))
    assert [r[0] for r in got] == [r[0] for r in records] and [r[3:] for r in got] == [r[3:] for r in records]
    assert got[3].uri == "http://example.org/3%20ü%0A"
    # The dictionary may be compressed itself.
    small = zstandard.ZstdCompressor().compress(data[8:8 + size])
    packed = data[:4] + len(small).to_bytes(4, "little") + small + data[8 + size:]
    assert list(warc.read_archive(io.BytesIO(packed))) == got
    for count in (0, 3):
        assert len(list(warc.read_archive(io.BytesIO(archive(made_up_pages(count))[0])))) == count


def test_damage_is_found():
    data, records = archive(made_up_pages(40))
    for broken in (data[:-5], data[:2000], data[:-100] + b"\0" + data[-99:]):
        with pytest.raises(ValueError):
            list(warc.read_archive(io.BytesIO(broken)))
    plain = warc.encode_record(records[5])
    assert warc.decode_record(plain).record_id == "urn:x:5"
    for old, new in [(b"WARC/1.1", b"WORC/1.1"), (b"Content-Length: ", b"Content-Length: 1"), (b"WARC-Date", b"WARC-Dote"), (b"sha1:", b"sha1:A"), (b"response", b"metadata")]:
        with pytest.raises(ValueError):
            warc.decode_record(plain.replace(old, new, 1))


def test_pages_come_back(spark, scratch):
    pages = made_up_pages(60) + [(100, None, None), (101, "", ""), (102, "u", "same"), (7, "u", "same"), (None, "u", "same"), (None, "u", "alone"), (102, "u", "same"), (103, "long", "é" * 3_000_000)]
    table = spark.createDataFrame([(*p, "p", "s", 1) for p in pages], SCHEMA).repartition(3)
    got = warc.read_archives(warc.archive_pages(table, f"{scratch}/a")).collect()
    stored = {r.record_id: bytes(r.payload) for r in got if r.refers_to is None}
    digest = lambda h: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode()
    name = lambda i: "urn:x-page:" + ("none" if i is None else str(i))
    assert sorted((r.record_id, r.payload_bytes, r.digest) for r in got) == sorted((name(i), len((h or "").encode()), digest(h)) for i, _, h in pages)
    for r in got:
        assert digest((stored[r.refers_to or r.record_id]).decode()) == r.digest
    latest = {}
    for i, _, h in pages:
        latest[h or ""] = max(latest.get(h or "", -1), -1 if i is None else i)
    refers = sorted((name(i), name(latest[h or ""])) for i, _, h in pages if latest[h or ""] not in (-1, i))
    assert sorted((r.record_id, r.refers_to) for r in got if r.refers_to) == refers
    long_only = warc.read_archives(warc.archive_pages(table, f"{scratch}/b", min_bytes=5))
    assert long_only.where(F.col("refers_to").isNotNull()).count() == len([1 for i, _, h in pages if len(h or "") > 4 and latest[h] not in (-1, i)])
    assert warc.read_archives(warc.archive_pages(table.limit(0), f"{scratch}/c")).count() == 0
