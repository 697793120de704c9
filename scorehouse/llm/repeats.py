"""Find keys that occur more than once in a corpus, and where.

Keys (64-bit hashes of passages) are shuffled in packed blocks instead of one row each. Every block sends
a key once, so a passage that is found everywhere puts one entry per block into its bucket, not one per
occurrence; its other occurrences in the block are already known to be repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = "bucket int, keys binary, docs binary, places binary"
BASE = 0x9E3779B97F4A7C15
_BLOCK_SCHEMA = pa.schema([("bucket", pa.int32()), ("keys", pa.binary()), ("docs", pa.binary()), ("places", pa.binary())])
_ANSWERS = pa.schema([("group", pa.int32()), ("docs", pa.binary()), ("places", pa.binary())])
_FOUND = pa.schema([("doc_id", pa.int64()), ("places", pa.binary())])


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base², ... modulo 2**64."""
    out = np.full(n, np.uint64(base % 2**64))
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def run_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` values from each place on, equal wherever the run is equal."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values * powers(BASE, len(values)), dtype=np.uint64)])
    h = (sums[size:] - sums[:-size]) * powers(pow(BASE, -1, 2**64), n)
    h ^= h >> np.uint64(32)  # the low bits of such sums alone are weak
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def document_groups(docs: np.ndarray, groups: int) -> np.ndarray:
    """A group for each document id, spread evenly."""
    return ((docs.astype(np.uint64) * np.uint64(BASE) >> np.uint64(33)) % np.uint64(groups)).astype(np.int32)


def packed_groups(groups: np.ndarray, columns: list[np.ndarray]) -> list[list]:
    """The distinct values of sorted ``groups``, and for each column the bytes of its values in each group."""
    cuts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])) if len(groups) else np.zeros(0, dtype=np.int64)
    ends = np.append(cuts[1:], len(groups)).tolist()
    return [groups[cuts], *([c[a:b].tobytes() for a, b in zip(cuts.tolist(), ends)] for c in columns)]


def pack_keys(keys: np.ndarray, docs: np.ndarray, places: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Rows of ``BLOCKS`` for the keys of one block. ``docs`` and ``places`` say where each key lies.

    The first place of a key goes to the key's bucket. If the block has the key more than once, all its
    places are repeats without further search; they go along in a row that has no keys, to a bucket chosen by a
    document of the block, so that the rows of different blocks spread even if all hold the same passage."""
    order = np.lexsort((places, docs, keys))
    keys, docs, places = keys[order], docs[order], places[order]
    first = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, dtype=bool)
    rows: list[tuple[int, bytes, bytes, bytes]] = []
    if not first.all():
        again = ~first | np.append(~first[1:], False)
        rows.append((int(document_groups(docs[again][:1], buckets)[0]), b"", docs[again].astype("<i8").tobytes(), places[again].astype("<i4").tobytes()))
    keys, docs, places = keys[first], docs[first], places[first]
    bucket = (keys % np.uint64(buckets)).astype(np.int32)
    order = np.lexsort((places, docs, bucket))
    keys, docs, places, bucket = keys[order], docs[order], places[order], bucket[order]
    cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])) if len(keys) else []
    for a, b in zip(cuts, [*cuts[1:], len(keys)]):
        rows.append((int(bucket[a]), keys[a:b].astype("<u8").tobytes(), docs[a:b].astype("<i8").tobytes(), places[a:b].astype("<i4").tobytes()))
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 4, _BLOCK_SCHEMA)], schema=_BLOCK_SCHEMA)


def repeated_places(blocks: DataFrame, buckets: int) -> DataFrame:
    """``doc_id`` and ``places`` (packed 32-bit numbers) where a key lies that also lies
    elsewhere; a place may be listed twice. ``blocks`` has the rows of ``pack_keys``."""
    def search(table: pa.Table) -> pa.Table:
        asked = [r for r in zip(*(table.column(c).to_pylist() for c in ("keys", "docs", "places")))]
        known = [(np.frombuffer(d, "<i8"), np.frombuffer(p, "<i4")) for k, d, p in asked if not k]
        asked = [r for r in asked if r[0]]
        none = (np.zeros(0, np.int64), np.zeros(0, np.int32))
        docs, places = (np.concatenate([x[i] for x in [none, *known]]) for i in (0, 1))
        if asked:
            keys, d, p = (np.frombuffer(b"".join(r[i] for r in asked), t) for i, t in enumerate(("<u8", "<i8", "<i4")))
            order = np.argsort(keys, kind="stable")
            same = keys[order][1:] == keys[order][:-1]
            hit = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
            docs, places = np.concatenate([docs, d[hit]]), np.concatenate([places, p[hit]])
        # Answers go back by groups of documents, so their number does not depend on that of the buckets.
        group = document_groups(docs, buckets)
        order = np.lexsort((places, docs, group))
        return pa.table([pa.array(c, t) for c, t in zip(packed_groups(group[order], [docs[order], places[order]]), _ANSWERS.types)], schema=_ANSWERS)

    def by_document(table: pa.Table) -> pa.Table:
        docs, places = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("docs", "<i8"), ("places", "<i4")))
        order = np.lexsort((places, docs))
        return pa.table([pa.array(c, t) for c, t in zip(packed_groups(docs[order], [places[order]]), _FOUND.types)], schema=_FOUND)

    answers = blocks.groupBy("bucket").applyInArrow(search, "group int, docs binary, places binary")
    return answers.groupBy("group").applyInArrow(by_document, "doc_id long, places binary")


def bucket_count(docs: DataFrame, bytes_each: int = 8 << 20) -> int:
    """How many buckets keep each one's share of the text's keys near ``bytes_each`` of text."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(16, -(-size // bytes_each))
