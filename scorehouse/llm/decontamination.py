"""Find benchmark items inside training documents, also when some of their words were changed.

An item matches a passage when few word edits turn one into the other. Edit distance is hard to search
by, so items and item-sized windows of the documents go through CGK embeddings: a random walk copies each
sequence into a longer one, moving on or repeating a word as a shared random function of the word says.
Two walks over similar sequences soon fall into step, so a small edit distance becomes a small Hamming
distance, and windows that agree with an item in a few sampled places are candidates. The sampling is
repeated until the target recall is reached; candidates are then verified by exact edit distance.

Most windows never get that far: with at most ``k`` edits a window keeps all but ``2 k`` of an item's word
pairs, and windows with too few word pairs of any item are left out without loss.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorehouse.llm.words import split_words, text_slices, word_hashes
from scorehouse.sources.tables import read_table

PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
PAIR_BITS = 20
SAMPLED = 3  # places that must agree
AGREEMENT = 0.5  # share of places that agree between a window at the edit limit and its item
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _pair_slots(words: np.ndarray) -> np.ndarray:
    """A slot of the word-pair table for every two neighbouring words."""
    return (_mix(words[:-1] * MIX + words[1:]) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)


def normal_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words without case and outer punctuation, and where each text starts."""
    words = split_words(texts)
    return word_hashes(pc.utf8_trim(pc.utf8_lower(words.vocabulary), PUNCTUATION))[words.codes], words.starts


def sampled_embeddings(words: np.ndarray, starts: np.ndarray, size: int, places: np.ndarray) -> np.ndarray:
    """Per walk (a row of ``places``) and window: a hash of the words at those places of its CGK embedding.

    All walks over all windows take each step together. A walk that has left its window reads zeros."""
    at = np.zeros((len(places), len(starts)), dtype=np.int64)
    total = np.zeros(at.shape, dtype=np.uint64)
    walks = np.arange(1, len(places) + 1, dtype=np.uint64)[:, None] * np.uint64(0xD1B54A32D192ED03)
    for step in range(int(places.max()) + 1):
        word = np.where(at < size, words[starts + np.minimum(at, size - 1)], np.uint64(0))
        sampled = (places == step).any(axis=1)
        total[sampled] = _mix(total[sampled] * MIX + word[sampled])
        at += (_mix(word + walks * np.uint64(step + 1)) >> np.uint64(63)).astype(np.int64)
    return total


def edit_distances(words: np.ndarray, starts: np.ndarray, items: np.ndarray, limit: int) -> np.ndarray:
    """Fewest word edits between each item (a row of ``items``) and the text from its start on, of any
    length; above ``limit`` only known to be more. All pairs move through the band of the matrix together."""
    size, far = items.shape[1], limit + 1
    band = np.full((2 * limit + 3, len(starts)), far, dtype=np.int16)  # cell d of row i: text length i + d - limit - 1
    for d in range(limit + 1, 2 * limit + 2):
        band[d] = d - limit - 1
    for i in range(1, size + 1):
        above = band.copy()
        band[:] = far
        for d in range(1, 2 * limit + 2):
            j = i + d - limit - 1
            if j < 0:
                continue
            best = np.minimum(above[d + 1], band[d - 1]) + 1
            band[d] = best if j == 0 else np.minimum(best, above[d] + (words[starts + j - 1] != items[:, i - 1]))
    return band.min(axis=0)


@dataclass
class ItemIndex:
    """Benchmark items of one length, and their hashes under every repetition of the sampling."""

    size: int
    limit: int
    ids: np.ndarray
    words: np.ndarray
    places: np.ndarray
    hashes: np.ndarray

    @classmethod
    def build(cls, size: int, limit: int, ids: list[int], rows: list[np.ndarray], repeats: int) -> ItemIndex:
        rng = np.random.default_rng(size)
        # A walk needs about two steps a word; few reach places behind that with words left.
        places = np.stack([rng.choice(max(SAMPLED, 9 * size // 5), SAMPLED, replace=False) for _ in range(repeats)])
        words = np.stack(rows)
        hashes = sampled_embeddings(words.ravel(), np.arange(len(ids)) * size, size, places)
        return cls(size, limit, np.array(ids), words, places, hashes)

    def candidates(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows and items (as indices) that agree in at least one repetition."""
        found = []
        for own, other in zip(self.hashes, sampled_embeddings(words, starts, self.size, self.places)):
            order = np.argsort(own)
            low, high = np.searchsorted(own[order], other, "left"), np.searchsorted(own[order], other, "right")
            count = high - low
            window = np.repeat(np.arange(len(starts)), count)
            found.append(window * len(own) + order[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())])
        return np.divmod(np.unique(np.concatenate(found)), len(self.ids))


def build_indexes(items: list[tuple[int, str | None]], max_edits: float, min_words: int, recall: float) -> tuple[list[ItemIndex], np.ndarray]:
    """Indexes by item length, and a table of all items' word pairs: per pair one bit for every length
    (modulo 64) that an item with this pair has."""
    words, starts = normal_words(pa.array([text for _, text in items], pa.string()))
    repeats = math.ceil(math.log(1 - recall) / math.log(1 - AGREEMENT ** SAMPLED))
    pairs, by_size = np.zeros(1 << PAIR_BITS, dtype=np.uint64), {}
    for (item, _), a, b in zip(items, starts, starts[1:]):
        if b - a >= min_words:
            by_size.setdefault(int(b - a), []).append((item, words[a:b]))
            pairs[_pair_slots(words[a:b])] |= np.uint64(1) << np.uint64((b - a) % 64)
    return [ItemIndex.build(m, int(max_edits * m + 1e-9), *map(list, zip(*rows)), repeats) for m, rows in sorted(by_size.items())], pairs


def search(indexes: list[ItemIndex], pairs: np.ndarray, words: np.ndarray, starts: np.ndarray) -> list[tuple[int, int, int, int]]:
    """``(text, item, first word, edits)`` of the best place of every item in every text."""
    if not indexes or len(words) == 0:
        return []
    gap = max(i.size + 2 * i.limit + 2 for i in indexes)  # blank words keep windows within a text
    text_of = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    spread = np.zeros(len(words) + gap * len(starts), dtype=np.uint64)
    spread[np.arange(len(words)) + gap * text_of] = words
    hits = np.concatenate([[0], np.cumsum(pairs[_pair_slots(spread)] != 0)])
    # A stretch of word pairs as long as the shortest item's must have some hits in any match.
    stretch = min(i.size for i in indexes) - 1
    need = min(max(1, -(-(i.size - 1 - 2 * i.limit - (i.size - 1) % stretch) // ((i.size - 1) // stretch))) for i in indexes)
    dense = np.flatnonzero(hits[stretch:] - hits[:-stretch] >= need)
    if len(dense) == 0:
        return []
    # Only the words around such stretches are looked at again.
    near = np.zeros(len(spread) + 2 * gap + 1, dtype=np.int64)
    np.add.at(near, np.maximum(dense - gap, 0), 1)
    np.add.at(near, dense + 2 * gap, -1)
    places = np.flatnonzero(np.cumsum(near)[:len(spread)] > 0)
    spread = np.append(spread[places], np.zeros(gap, dtype=np.uint64))
    sizes_at = pairs[_pair_slots(spread)]
    best: dict[tuple[int, int], tuple[int, int]] = {}
    origin = starts[:-1] + gap * np.arange(len(starts) - 1)
    for index in indexes:
        hits = np.concatenate([[0], np.cumsum((sizes_at >> np.uint64(index.size % 64)) & np.uint64(1)).astype(np.int64)])
        kept = np.flatnonzero(hits[index.size - 1:][:len(places)] - hits[:len(places)] >= index.size - 1 - 2 * index.limit)
        for part in range(0, len(kept), 20_000):
            window, item = index.candidates(spread, kept[part:part + 20_000])
            at = kept[part:part + 20_000][window]
            edits = edit_distances(spread, at, index.words[item], index.limit)
            ok = edits <= index.limit
            at = places[at]
            text = np.searchsorted(origin, at[ok], "right") - 1
            for t, i, place, e in zip(text.tolist(), index.ids[item[ok]].tolist(), (at[ok] - origin[text]).tolist(), edits[ok].tolist()):
                best[t, i] = min(best.get((t, i), (e, place)), (e, place))
    return [(t, i, place, e) for (t, i), (e, place) in sorted(best.items())]


def find_leaks(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.2, min_words: int = 5, recall: float = 0.99,
               block: int = 5000) -> DataFrame:
    """``doc_id``, ``item_id``, ``first_word`` and ``edits`` for every item that a document contains with
    at most ``max_edits`` word edits per word of the item; of several places the closest counts.

    Items with a null text or fewer than ``min_words`` words are too short to identify and are left
    out. Tasks receive at most ``block`` items at a time, and the documents are read once for each
    such block. Words are compared without case and outer punctuation. Null and empty texts contain
    nothing. Only ``doc_id`` and ``text`` of documents and ``item_id`` and ``text`` of items are read.
    """
    spark = docs.sparkSession
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("first_word", pa.int64()), ("edits", pa.int64())])
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def leaks(items: list[tuple[int, str | None]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(build_indexes(items, max_edits, min_words, recall))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, "text", 16 << 20):
                found = search(*shared.value, *normal_words(batch.column(1)))
                columns = list(zip(*found)) if found else [[]] * 4
                ids = batch.column(0).take(pa.array(columns[0], pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, pa.int64()) for c in columns[1:])], schema=schema)

        return docs.mapInArrow(scan, "doc_id long, item_id long, first_word long, edits long")

    rows = benchmark.select(F.col("item_id").cast("long"), "text").distinct().toLocalIterator()
    result = leaks([tuple(r) for r in islice(rows, block)])
    while items := [tuple(r) for r in islice(rows, block)]:
        result = result.union(leaks(items))
    return result


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that contain no benchmark item. Rows without an id or with a shared one are
    told apart by their text."""
    keyed = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    leaks = find_leaks(keyed.select(F.col("__row").alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("__row")).distinct()
    return keyed.join(leaks, "__row", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return find_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
