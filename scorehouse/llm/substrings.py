"""Remove passages that occur more than once in a corpus.

A passage is a window of consecutive words. Hashing every window and shuffling all hashes would cost
many times the text, so shorter anchors are hashed first, and only at places whose number within the
document, modulo a period, belongs to a difference cover. Any two places have a common distance to such a
place, so two equal windows always share an anchor. Anchors that occur more than once are then extended:
only the windows around them are hashed whole and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorehouse.llm.repeats import BLOCKS, bucket_count, pack_keys, repeated_places, run_hashes
from scorehouse.llm.words import split_words, text_slices
from scorehouse.sources.tables import read_table

# Periods and their difference covers: every number below the period is a difference of two members.
COVERS = {21: (0, 1, 4, 14, 16), 7: (0, 1, 3), 1: (0,)}
BLOCK_BYTES = 16 << 20


def cover_for(window: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves anchors of at least a third of the window."""
    return next((p, members) for p, members in COVERS.items() if window - p + 1 >= max(1, window // 3))


def marked_places(packed: bytes | None) -> np.ndarray:
    return np.frombuffer(packed or b"", dtype="<i4")


def _keys_at(batch: pa.RecordBatch, size: int, chosen) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of runs of ``size`` words, their documents and places; ``chosen(row, places)`` picks among a document's runs."""
    words = split_words(batch.column(1))
    hashes, ids = run_hashes(words.hashes(), size), batch.column(0).to_numpy()
    keys, docs, places = [], [], []
    for d in range(batch.num_rows):
        start, runs = words.starts[d], words.starts[d + 1] - words.starts[d] - size + 1
        if runs > 0:
            at = chosen(d, int(runs))
            keys.append(hashes[start + at])
            docs.append(np.full(len(at), ids[d]))
            places.append(at)
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(docs), np.concatenate(places)


def repeated_anchors(docs: DataFrame, window: int, buckets: int) -> DataFrame:
    """``row`` and ``places`` of the anchors at cover places that occur more than once. ``docs`` starts with ``row``
    and ``text``, as in ``repeated_windows``."""
    period, members = cover_for(window)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        in_cover = np.isin(np.arange(period), members)
        for batch in text_slices(batches, "text", BLOCK_BYTES):
            yield pack_keys(*_keys_at(batch, window - period + 1, lambda d, n: np.flatnonzero(np.resize(in_cover, n))), buckets)

    return repeated_places(docs.mapInArrow(anchors, BLOCKS), buckets).withColumnRenamed("doc_id", "row")


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """``row`` and ``places`` (of their first words) of the windows that occur more than once. ``docs`` has ``row``,
    ``text`` and ``doc_id``."""
    period, _ = cover_for(window)
    buckets = bucket_count(docs)

    def around_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", BLOCK_BYTES):
            marks = batch.column(2).to_pylist()

            def near(d: int, n: int) -> np.ndarray:
                open_ = np.zeros(n + period + 1, dtype=np.int64)  # +1 where a span of candidates starts, -1 behind it
                at = np.minimum(marked_places(marks[d]), n + period - 1)
                np.add.at(open_, np.maximum(at - period + 1, 0), 1)
                np.add.at(open_, at + 1, -1)
                return np.flatnonzero(np.cumsum(open_)[:n] > 0)

            yield pack_keys(*_keys_at(batch, window, near), buckets)

    anchored = docs.join(repeated_anchors(docs, window, buckets).hint("shuffle_hash"), "row")
    # All columns of docs are kept, so that this join and the last one can share one shuffle of the texts.
    found = repeated_places(anchored.select("row", "text", "places", "doc_id").mapInArrow(around_anchors, BLOCKS), buckets)
    return found.withColumnRenamed("doc_id", "row")


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """``doc_id``, ``text`` (the words that are left, joined by blanks), ``n_words`` and ``n_removed``.

    Every word goes that lies in a window of ``window`` words which also starts anywhere else, in the
    same document or another; windows are judged on the input. A null text has no words. Rows
    are told apart by id and text, so ids may be null or repeated; rows equal in both are copies of each
    other. Only ``doc_id`` and ``text`` are read.
    """
    docs = docs.select(F.xxhash64("doc_id", "text").alias("row"), "text", F.col("doc_id").cast("long").alias("doc_id"))
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", BLOCK_BYTES):
            texts, sizes, removed = [], [], []
            for text, packed in zip(batch.column(0), batch.column(1)):
                words = (text.as_py() or "").encode("utf-8").split()
                gone = np.zeros(len(words) + 1, dtype=np.int64)
                places = np.unique(marked_places(packed.as_py()))
                places = places[places + window <= len(words)]
                gone[places] += 1
                np.add.at(gone, places + window, -1)
                gone = np.cumsum(gone)[:-1] > 0
                texts.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if len(places) else words).decode("utf-8"))
                sizes.append(len(words))
                removed.append(int(gone.sum()))
            yield pa.RecordBatch.from_arrays([batch.column(2), pa.array(texts, pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())], schema=schema)

    marked = docs.join(repeated_windows(docs, window).hint("shuffle_hash"), "row", "left")
    return marked.select("text", "places", "doc_id").mapInArrow(remove, "doc_id long, text string, n_words long, n_removed long")


def passage_removal(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its words, how many lie in repeated passages, and a digest of the rest."""
    return remove_repeated_passages(read_table(spark, base, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
