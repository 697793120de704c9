"""Remove byte strings that occur earlier in a corpus, by merging sorted contexts.

Every long repeated string contains an anchor, a short string chosen by content alone, so equal strings
choose equal anchors. Around each anchor that occurs more than once a context is cut out that holds all
windows with that anchor. Contexts of one anchor meet in one task, where they are merged as in a positional
Burrows-Wheeler transform: byte by byte, the interleaving of all contexts is refined by one stable pass,
after which those with a long common string up to that byte are neighbours. The runs of neighbours are the
repeated intervals, and no suffix is ever sorted as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorehouse.llm.repeats import BASE, BLOCKS, bucket_count, document_groups, pack_keys, packed_groups, repeated_places, run_hashes
from scorehouse.llm.words import text_slices
from scorehouse.sources.tables import read_table

BLOCK_BYTES = 4 << 20
NO_ID = -(2**63)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in a row, and where each text starts; a null text has none."""
    parts = [(t.as_py() or "").encode("utf-8") for t in texts]
    return np.frombuffer(b"".join(parts), dtype=np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours, from runs of doubling length."""
    best, length = values, 1
    while 2 * length <= width:
        best, length = pick(best[:-length], best[length:]), 2 * length
    return best if length == width else pick(best[:len(values) - width + 1], best[width - length:])


def find_anchors(data: np.ndarray, window: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the strings of ``size`` bytes that have the lowest hash within some window."""
    hashes, width = run_hashes(data.astype(np.uint64) + np.uint64(1), size), window - size + 1
    if len(hashes) < width:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    edge = np.zeros(width - 1, dtype=np.uint64)
    lowest = np.concatenate([edge, sliding(hashes, width, np.minimum), edge])
    places = np.flatnonzero(sliding(lowest, width, np.maximum) == hashes)
    return places, hashes[places]


def merge_contexts(keys: np.ndarray, texts: np.ndarray, first: np.ndarray, last: np.ndarray, window: int) -> np.ndarray:
    """Which windows of each context repeat one of an earlier context with the same key.

    Contexts are sorted by key and then by place in the corpus. ``first`` and ``last`` bound the windows of
    each one that lie within its document."""
    n, width = texts.shape
    group = np.cumsum(np.append(True, keys[1:] != keys[:-1])) * 256
    order, rolling = np.arange(n), np.zeros(n, dtype=np.uint64)
    repeats = np.zeros((n, width - window + 1), dtype=bool)
    base, leaving = np.uint64(BASE), np.uint64(pow(BASE, window, 2**64))
    for column in range(width):
        symbols = texts[:, column]
        order = order[np.argsort(group[order] + symbols[order], kind="stable")]
        rolling = rolling * base + (symbols.astype(np.uint64) + np.uint64(1))
        start = column - window + 1
        if start > 0:
            rolling -= (texts[:, start - 1].astype(np.uint64) + np.uint64(1)) * leaving
        if start >= 0:
            inside = order[(first[order] <= start) & (start <= last[order])]
            if len(inside):
                breaks = np.append(True, (rolling[inside[1:]] != rolling[inside[:-1]]) | (group[inside[1:]] != group[inside[:-1]]))
                earliest = np.minimum.reduceat(inside, np.flatnonzero(breaks))
                repeats[inside, start] = True
                repeats[earliest, start] = False
    return repeats


def repeated_strings(docs: DataFrame, window: int, size: int) -> DataFrame:
    """``doc_id``, ``starts`` and ``counts`` (packed 32-bit numbers): runs of windows that also start earlier."""
    buckets, before = bucket_count(docs), window - size

    def anchor_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", BLOCK_BYTES):
            data, starts = text_bytes(batch.column(1))
            places, keys = find_anchors(data, window, size)
            row = np.searchsorted(starts, places, "right") - 1
            whole = places + size <= starts[row + 1]
            places, keys, row = places[whole], keys[whole], row[whole]
            yield pack_keys(keys, batch.column(0).to_numpy()[row], places - starts[row], buckets)

    context_schema = pa.schema([("bucket", pa.int32()), *((c, pa.binary()) for c in ("keys", "docs", "places", "bounds", "texts"))])
    answer_schema = pa.schema([("group", pa.int32()), *((c, pa.binary()) for c in ("docs", "starts", "counts"))])
    found_schema = pa.schema([("doc_id", pa.int64()), ("starts", pa.binary()), ("counts", pa.binary())])

    def cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", BLOCK_BYTES):
            data, starts = text_bytes(batch.column(1))
            # A place listed twice would look like an earlier copy of itself.
            marks = [np.unique(np.frombuffer(p or b"", dtype="<i4")).astype(np.int64) for p in batch.column(2).to_pylist()]
            row = np.repeat(np.arange(len(marks)), [len(m) for m in marks])
            at = starts[row] + np.concatenate(marks)
            keys = run_hashes(data.astype(np.uint64) + np.uint64(1), size)[at] if len(at) else np.zeros(0, np.uint64)
            docs_, places = batch.column(0).to_numpy()[row], at - starts[row] - before
            first = np.maximum(0, -places)
            last = np.minimum(before, starts[row + 1] - starts[row] - window - places)
            padded = np.concatenate([np.zeros(before, np.uint8), data, np.zeros(window, np.uint8)])
            order = np.lexsort((places, docs_, keys))
            order = order[first[order] <= last[order]]
            for some in np.array_split(order, max(1, len(order) // 20_000)):
                if len(some):
                    texts = padded[at[some][:, None] + np.arange(before + window)]
                    bounds = np.stack([first[some], last[some]], axis=1).astype("<i2")
                    bucket = (keys[some] % np.uint64(buckets)).astype(np.int32)
                    by = np.argsort(bucket, kind="stable")
                    columns = [keys[some].astype("<u8"), docs_[some].astype("<i8"), places[some].astype("<i4"), bounds, texts]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(packed_groups(bucket[by], [c[by] for c in columns]), context_schema.types)], schema=context_schema)

    def merge(table: pa.Table) -> pa.Table:
        keys, docs_, places, bounds, texts = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (
            ("keys", "<u8"), ("docs", "<i8"), ("places", "<i4"), ("bounds", "<i2"), ("texts", "u1")))
        order = np.lexsort((places, docs_, keys))
        keys, docs_, places, bounds = keys[order], docs_[order], places[order], bounds.reshape(-1, 2)[order]
        repeats = merge_contexts(keys, texts.reshape(len(order), -1)[order], bounds[:, 0], bounds[:, 1], window)
        edges = np.diff(np.pad(repeats, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, start), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        docs_, starts, counts = docs_[row], (places[row] + start).astype("<i4"), (end - start).astype("<i4")
        group = document_groups(docs_, buckets)
        by = np.argsort(group, kind="stable")
        return pa.table([pa.array(c, t) for c, t in zip(packed_groups(group[by], [docs_[by], starts[by], counts[by]]), answer_schema.types)], schema=answer_schema)

    def by_document(table: pa.Table) -> pa.Table:
        docs_, starts, counts = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("docs", "<i8"), ("starts", "<i4"), ("counts", "<i4")))
        by = np.argsort(docs_, kind="stable")
        return pa.table([pa.array(c, t) for c, t in zip(packed_groups(docs_[by], [starts[by], counts[by]]), found_schema.types)], schema=found_schema)

    anchored = docs.join(repeated_places(docs.mapInArrow(anchor_keys, BLOCKS), buckets).hint("shuffle_hash"), "doc_id")
    contexts = anchored.select("doc_id", "text", "places").mapInArrow(
        cut_contexts, "bucket int, keys binary, docs binary, places binary, bounds binary, texts binary")
    answers = contexts.groupBy("bucket").applyInArrow(merge, "group int, docs binary, starts binary, counts binary")
    return answers.groupBy("group").applyInArrow(by_document, "doc_id long, starts binary, counts binary")


def remove_repeated_strings(docs: DataFrame, window: int = 100, size: int = 32) -> DataFrame:
    """``doc_id``, ``rest`` (the bytes that are left), ``n_bytes``, ``n_removed`` and ``n_spans`` (runs removed).

    Every byte of the UTF-8 text goes that lies in a string of ``window`` bytes which also starts earlier: in
    a document with a smaller id, or further ahead in the same one. Strings are judged on the input and never
    cross documents. A null text has no bytes. ``doc_id`` must tell documents apart; rows that share one count
    as a single document. Only ``doc_id`` and ``text`` are read. ``size`` is the length of the anchors.
    """
    # Never null, so that all joins by it can share one shuffle of the texts.
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    schema = pa.schema([("doc_id", pa.int64()), ("rest", pa.binary()), *((c, pa.int64()) for c in ("n_bytes", "n_removed", "n_spans"))])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", BLOCK_BYTES):
            rows = []
            for text, starts, counts in zip(*(batch.column(i) for i in (1, 2, 3))):
                data = np.frombuffer((text.as_py() or "").encode("utf-8"), dtype=np.uint8)
                depth = np.zeros(len(data) + 1, dtype=np.int64)
                at = np.frombuffer(starts.as_py() or b"", "<i4")
                end = at + np.frombuffer(counts.as_py() or b"", "<i4") + window - 1
                inside = end <= len(data)
                np.add.at(depth, at[inside], 1)
                np.add.at(depth, end[inside], -1)
                gone = np.cumsum(depth)[:-1] > 0
                spans = int(np.count_nonzero(gone & ~np.append(False, gone[:-1]))) if len(gone) else 0
                rows.append((data[~gone].tobytes(), len(data), int(gone.sum()), spans))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), schema.types[1:]))], schema=schema)

    marked = docs.join(repeated_strings(docs, window, size).hint("shuffle_hash"), "doc_id", "left")
    left = marked.select("doc_id", "text", "starts", "counts").mapInArrow(remove, "doc_id long, rest binary, n_bytes long, n_removed long, n_spans long")
    return left.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def string_removal(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its bytes, how many repeat earlier text, in how many runs, and a digest of the rest."""
    return remove_repeated_strings(read_table(spark, base, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("rest", 256).alias("kept_sha256"))
