"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits, each the majority of that bit over the hashes of its word
shingles. Documents whose fingerprints differ in few bits are linked. The links come from a join of
the binary trie of all fingerprints with itself: pairs of nodes are followed down together, their
differing bits are added up, and a pair is dropped as soon as it has more than the budget allows.

The top of the trie is spread over the cluster. If two fingerprints differ in at most ``k`` bits, one
of ``k + 1`` bit blocks is equal in both, so one trie per block starts with that block, and each of its
values is a subtree that one task can join with itself. A subtree with very many fingerprints is opened
further: its child nodes are paired, within the same bit budget, before they go to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorehouse.llm.components import connected_components, smallest_reachable
from scorehouse.session import shared_dir
from scorehouse.sources.tables import read_table

BITS = 64


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's lower-cased word shingles; 0 if it has no words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[:len(words) - size + 1]
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), (ends[size - 1:] - 1).tolist())], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):  # 64 bytes for each hash at a time
        part = hashes[start:start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long with the 64 bits) of every document."""
    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), dtype=np.uint64, count=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, fingerprint long")


def trie_links(keys: np.ndarray, tops: np.ndarray, sides: np.ndarray, budget: int, frontier: int = 1 << 20) -> np.ndarray:
    """For every fingerprint the index of the smallest one it reaches over links found in these subtrees.

    ``keys`` (distinct within a top) are sorted by ``tops``, then ``sides``, then key. Tops are
    subtrees to join, each with itself, or, where it has two sides, one side with the other. A node is
    a run of the sorted keys, and its children are split where the next bit turns to one. Node pairs
    whose members all reach each other already are dropped; at most about ``frontier`` pairs are
    followed at a time, so memory stays bounded.
    """
    n = len(keys)
    # Neighbours in sorted order are often near copies; linking them first lets whole subtrees be dropped.
    near = np.flatnonzero((tops[1:] == tops[:-1]) & (np.bitwise_count(keys[1:] ^ keys[:-1]) <= budget))
    root = smallest_reachable(n, near, near + 1)
    cut = np.flatnonzero(np.concatenate([[True], (tops[1:] != tops[:-1]) | (sides[1:] != sides[:-1])]))
    ends = np.append(cut[1:], n)
    crossed = np.flatnonzero(tops[cut[1:]] == tops[cut[:-1]])  # runs whose other side follows
    alone = np.setdiff1d(np.arange(len(cut)), np.concatenate([crossed, crossed + 1]))
    alone = alone[sides[cut[alone]] == 0]  # a lone side of a pair has no partner
    lo_a, hi_a = np.concatenate([cut[alone], cut[crossed]]), np.concatenate([ends[alone], ends[crossed]])
    lo_b, hi_b = np.concatenate([cut[alone], cut[crossed + 1]]), np.concatenate([ends[alone], ends[crossed + 1]])
    stack = [(BITS - 1, lo_a, hi_a, lo_b, hi_b, np.zeros(len(lo_a), dtype=np.int8))]
    ones = np.zeros(0)
    ones_bit = None
    while stack:
        bit, lo_a, hi_a, lo_b, hi_b, errors = stack.pop()
        if len(lo_a) > frontier:
            half = len(lo_a) // 2
            stack += [(bit, *(x[half:] for x in (lo_a, hi_a, lo_b, hi_b, errors))), (bit, *(x[:half] for x in (lo_a, hi_a, lo_b, hi_b, errors)))]
            continue
        # Single keys are compared at once instead of bit by bit.
        single = (hi_a - lo_a == 1) & (hi_b - lo_b == 1)
        a, b = lo_a[single], lo_b[single]
        linked = (a != b) & (np.bitwise_count(keys[a] ^ keys[b]) <= budget)
        if linked.any():
            merged = smallest_reachable(n, np.concatenate([np.arange(n), a[linked]]), np.concatenate([root, b[linked]]))
            root = merged
        changes = np.concatenate([[0], np.cumsum(root[1:] != root[:-1])])
        known = (root[lo_a] == root[lo_b]) & (changes[lo_a] == changes[hi_a - 1]) & (changes[lo_b] == changes[hi_b - 1])
        keep = ~single & ~known
        if bit < 0 or not keep.any():
            continue
        lo_a, hi_a, lo_b, hi_b, errors = (x[keep] for x in (lo_a, hi_a, lo_b, hi_b, errors))
        if ones_bit != bit:  # how many keys before each place have this bit
            ones, ones_bit = np.concatenate([[0], np.cumsum((keys >> np.uint64(bit)) & np.uint64(1)).astype(np.int64)]), bit
        mid_a, mid_b = hi_a - (ones[hi_a] - ones[lo_a]), hi_b - (ones[hi_b] - ones[lo_b])
        same = lo_a == lo_b
        parts = [(lo_a, mid_a, lo_b, mid_b, errors, None), (mid_a, hi_a, mid_b, hi_b, errors, None),
                 (lo_a, mid_a, mid_b, hi_b, errors + 1, None), (mid_a, hi_a, lo_b, mid_b, errors + 1, ~same)]
        chosen = [(p[0] < p[1]) & (p[2] < p[3]) & (p[4] <= budget) & (True if p[5] is None else p[5]) for p in parts]
        stack.append((bit - 1, *(np.concatenate([p[i][c] for p, c in zip(parts, chosen)]) for i in range(5))))
    return root


def hamming_links(prints: DataFrame, max_bits: int = 3, subtree: int = 50_000) -> DataFrame:
    """Links (``a``, ``b``) between ids in ``prints`` (``id``, ``fingerprint``; distinct fingerprints) that
    connect all fingerprints with at most ``max_bits`` differing bits. Each task returns a spanning
    forest of its links, never all pairs of a group. ``subtree`` is the number of fingerprints from
    which a subtree is opened further."""
    width = BITS // (max_bits + 1)
    rotated = F.expr(f"shiftleft(fingerprint, block * {width}) | shiftrightunsigned(fingerprint, {BITS} - block * {width})")
    keyed = prints.select("id", "fingerprint", F.explode(F.sequence(F.lit(0), F.lit(max_bits))).alias("block"))
    keyed = keyed.select("id", "block", F.when(F.col("block") == 0, F.col("fingerprint")).otherwise(rotated).alias("key"))
    keyed = keyed.withColumn("top", F.expr(f"shiftrightunsigned(key, {BITS - width})"))
    # At most one row per `subtree` fingerprints.
    large = keyed.groupBy("block", "top").count().where(F.col("count") > subtree)
    large = large.select("block", "top", F.ceil(F.log2(F.col("count") / subtree)).cast("int").alias("depth"))
    keyed = keyed.join(large, ["block", "top"], "left").withColumn("depth", F.least(F.coalesce("depth", F.lit(0)), F.lit(12)))
    child = F.expr(f"shiftrightunsigned(shiftleft(key, {width}), 1) >> ({BITS - 1} - depth)")
    keyed = keyed.withColumn("child", F.when(F.col("depth") == 0, F.lit(0)).otherwise(child))
    flips = F.expr(f"filter(sequence(0L, shiftleft(1L, depth) - 1), m -> bit_count(m) <= {max_bits})")
    tasks = keyed.withColumn("flip", F.explode(flips)).select(
        "id", "key", F.xxhash64("block", "top", F.least("child", F.col("child").bitwiseXOR(F.col("flip"))), "flip").alias("pair"),
        (F.col("child") > F.col("child").bitwiseXOR(F.col("flip"))).cast("int").alias("side"), (F.col("flip") != 0).alias("crossed"))
    tasks = tasks.repartition("pair").sortWithinPartitions("pair", "side")
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "pair", 400_000):
            ids, key, pair, side = (table.column(c).to_numpy() for c in ("id", "key", "pair", "side"))
            # A pair's key range starts at side 1 if it has no side 0; such a run has nobody to meet.
            side = np.where(table.column("crossed").to_numpy(zero_copy_only=False), side + 1, 0)
            order = np.lexsort((key.view(np.uint64), side, pair))
            ids, key, pair, side = ids[order], key[order].view(np.uint64), pair[order], side[order]
            root = trie_links(key, pair, side, max_bits)
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], schema=schema)

    return tasks.mapInArrow(join, "a long, b long")


def whole_groups(batches: Iterator[pa.RecordBatch], column: str, rows: int) -> Iterator[pa.Table]:
    """Tables of at least ``rows`` rows (the last may have fewer) that cut no group of equal neighbours in ``column``."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        values = table.column(column).to_numpy()
        breaks = np.flatnonzero(values[1:] != values[:-1])
        if len(breaks):
            cut = int(breaks[-1]) + 1
            yield table.slice(0, cut).combine_chunks()
            held = table.slice(cut).combine_chunks().to_batches()
            count = table.num_rows - cut
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` (the smallest doc_id reachable over links) per document.

    Documents without words, null texts included, share fingerprint 0 and link like any others.
    Equal fingerprints are reduced to their smallest doc_id before the join, so copies cost nothing
    there. Only ``doc_id`` and ``text`` are read.
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    component = connected_components(hamming_links(distinct, max_bits))
    classes = distinct.join(component, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint as 16 hexadecimal digits and the id of its group of near copies."""
    found = near_duplicates(read_table(spark, base, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
