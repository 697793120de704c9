"""Pack documents into training sequences so that neighbours are alike.

Every document gets a point in a few dimensions, a random projection of its hashed token counts. Its
place on a Hilbert curve through that space orders the documents; the ordered token stream is then cut
into sequences of equal length, so only the last sequence of all can need padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorehouse.llm.words import split_words, text_slices
from scorehouse.session import run_dir
from scorehouse.sources.tables import read_table

DIMENSIONS = 3
CURVE_BITS = 12
# Words of Latin letters and ASCII punctuation behind them: their pieces need no Unicode rules.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN_WORD = rf"^[{LETTERS}]*[!-/:-@\[-`{{-~]*$"


def hilbert_key(points: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Places on the Hilbert curve of points with ``bits``-bit coordinates (one row per point)."""
    x = points.astype(np.uint64).copy()
    dims, one = x.shape[1], np.uint64(1)
    for b in range(bits - 1, 0, -1):  # turn each cell's frame into that of the cell around it
        low = np.uint64((1 << b) - 1)
        for i in range(dims):
            flip = (x[:, i] >> np.uint64(b)) & one == one
            swapped = np.where(flip, np.uint64(0), (x[:, 0] ^ x[:, i]) & low)
            x[:, 0] ^= np.where(flip, low, swapped)
            x[:, i] ^= swapped
    for i in range(1, dims):
        x[:, i] ^= x[:, i - 1]
    turn = np.zeros(len(x), dtype=np.uint64)
    for b in range(bits - 1, 0, -1):
        turn ^= np.where((x[:, -1] >> np.uint64(b)) & one == one, np.uint64((1 << b) - 1), np.uint64(0))
    x ^= turn[:, None]
    key = np.zeros(len(x), dtype=np.uint64)
    for b in range(bits - 1, -1, -1):
        for i in range(dims):
            key = key << one | (x[:, i] >> np.uint64(b)) & one
    return key.astype(np.int64)


class WordTokenizer:
    """Token ids of words, by the tokenizer file of a vocabulary that ignores white space.

    The name of a special token in a text gives that token, as the tokenizer does by default. Plain words are lower-cased and separated from their punctuation in bulk and go to the vocabulary's
    merges directly; all others pass through the whole tokenizer. Both ways give the same ids.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_file(path)
        self.merges = Tokenizer(self.whole.model)
        self.merges.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.whole.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and where each word's ids start (one entry more than words)."""
        plain = pc.match_substring_regex(words, PLAIN_WORD).to_numpy(zero_copy_only=False) & (pc.binary_length(words).to_numpy() > 0)
        counts = np.zeros(len(words), dtype=np.int64)
        chosen = words.filter(pa.array(plain))
        apart = pc.replace_substring_regex(chosen, rf"^([{LETTERS}]+)([^{LETTERS}]+)$", r"\1 \2")
        texts = pc.utf8_lower(apart).to_pylist()
        blocks = self.merges.encode_batch_fast([" ".join(texts[i:i + 500]) for i in range(0, len(texts), 500)], add_special_tokens=False)
        plain_ids = np.concatenate([np.zeros(0, dtype=np.uint16), *(np.array(b.ids, dtype=np.uint16) for b in blocks)])
        pieces = 1 + pc.match_substring(apart, " ").to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.concatenate([[0], np.flatnonzero(self.closes[plain_ids]) + 1])[np.concatenate([[0], np.cumsum(pieces)])]
        counts[plain] = np.diff(ends)
        others = [e.ids for e in self.whole.encode_batch_fast(words.filter(pa.array(~plain)).to_pylist(), add_special_tokens=False)]
        counts[~plain] = [len(ids) for ids in others]
        starts = np.concatenate([[0], np.cumsum(counts)])
        ids = np.zeros(starts[-1], dtype=np.uint16)
        from_plain = np.repeat(plain, counts)
        ids[from_plain] = plain_ids
        ids[~from_plain] = np.concatenate([np.zeros(0, dtype=np.uint16), *(np.array(x, dtype=np.uint16) for x in others)])
        return ids, starts


@lru_cache(maxsize=2)
def tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process, kept between batches."""
    return WordTokenizer(path)


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``doc_id``, ``n`` (tokens), ``curve`` (place on the Hilbert curve) and ``ids`` (16 bits each) per row."""
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("curve", pa.int64()), ("ids", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tokenizer(tokenizer_path)
        axes = np.random.default_rng(11).standard_normal((len(tokens.closes), DIMENSIONS)).astype(np.float32)
        for batch in text_slices(batches, "text", 24 << 20):
            words = split_words(batch.column(1))
            ids, starts = tokens.encode(words.vocabulary)
            sizes = np.diff(starts)
            rows, places = [], np.zeros((batch.num_rows, DIMENSIONS))
            for d in range(batch.num_rows):
                codes = words.codes[words.starts[d]:words.starts[d + 1]]
                count = sizes[codes]
                shift = np.cumsum(count) - count
                own = np.append(ids[np.repeat(starts[codes] - shift, count) + np.arange(count.sum())], np.uint16(end_id))
                places[d] = axes[own].sum(axis=0) / np.sqrt(len(own))
                rows.append(own.astype("<u2").tobytes())
            # A logistic curve spreads the sums evenly over the unit cube.
            cells = (1 / (1 + np.exp(-np.clip(places, -30, 30) / 2)) * ((1 << CURVE_BITS) - 1)).astype(np.uint64)
            n = np.array([len(r) // 2 for r in rows], dtype=np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(hilbert_key(cells)), pa.array(rows, pa.binary())], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, n long, curve long, ids binary")


def stream_starts(rows: DataFrame) -> DataFrame:
    """``row`` and ``start``: how many tokens come before each row in curve order.

    Rows are range-sorted and summed up within their partition; what remains to add is one number for
    each partition."""
    ordered = rows.select("row", "n", "curve").repartitionByRange("curve", "row").withColumn("part", F.spark_partition_id())
    ordered = ordered.sortWithinPartitions("curve", "row")

    def running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            n = batch.column(1).to_numpy()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total + np.cumsum(n) - n), batch.column(1), batch.column(3)], names=["row", "start", "n", "part"])
            total += int(n.sum())

    local = ordered.mapInArrow(running, "row long, start long, n long, part int").checkpoint()
    sums = local.groupBy("part").agg(F.sum("n").alias("n"))
    before = sums.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return local.join(F.broadcast(before), "part").select("row", (F.col("start") + F.col("before")).alias("start"))


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut all documents into pieces and lay them gaplessly into sequences of ``length`` tokens.

    One row per piece: ``doc_id``, ``start`` (tokens of the document before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (its place in the sequence) and ``tokens`` (ids as
    little-endian unsigned 32-bit numbers). Every document ends with ``end_id``; a null or empty text
    has that token only. Rows with the same doc_id are packed one by one. Only ``doc_id`` and ``text``
    are read.
    """
    folder = run_dir(docs.sparkSession, "packing")
    tokenize(docs, tokenizer_path, end_id).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")] + [("tokens", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = []
            for doc_id, n, place, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n", "place", "ids"))):
                wide = np.frombuffer(ids, dtype="<u2").astype("<u4").tobytes()
                at = 0
                while at < n:
                    sequence, offset = divmod(place + at, length)
                    size = min(n - at, length - offset)
                    pieces.append((doc_id, at, size, n, sequence, offset, wide[4 * at:4 * (at + size)]))
                    at += size
            columns = zip(*pieces) if pieces else [[] for _ in schema]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    starts = stream_starts(rows).withColumnRenamed("start", "place").hint("shuffle_hash")
    placed = rows.select("row", "doc_id", "n", "ids").join(starts, "row").select("doc_id", "n", "place", "ids")
    return placed.mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """The pieces of all documents in sequences of 2048 tokens, with a checksum of each piece's ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, base, "documents"), vocabulary)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
