"""Find and collapse stretches of text that repeat with a fixed period.

A run is a stretch of words in which every word equals the one a period before it, and which no
neighbouring word extends. Broken templates, scraped menus and looping model output show up as runs.

Words arrive in order. Every completed block of ``2**k`` words is a catcher: it waits for its own content to
come back one to two powers of two further on, the distance of the periods it is in charge of. Any square
(a stretch followed by its copy) of such a period holds a whole block, so none is missed. While the blocks
that follow come back at the same distance, the squares they close belong to one run, which grows with the
text. Only the ends of a run lie between blocks and are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorehouse.llm.repeats import BASE, powers
from scorehouse.llm.words import split_words, text_slices


class Catchers:
    """The catchers for periods from ``low`` to ``2 * low - 1``, one for each block of ``size`` words."""

    def __init__(self, low: int):
        self.low, self.size = low, max(1, low // 2)
        self.passed = 0  # blocks that have seen all words within their reach
        self.since = np.full(low, -1)  # per period, the first block of the chain that still comes back
        self.chains: list[np.ndarray] = []

    def advance(self, sums: np.ndarray, inverse: np.ndarray, last: bool = False) -> None:
        """Compare all blocks whose reach the text has passed, or all there are if no more text comes.

        ``sums`` are running sums of word hashes times powers, ``inverse`` the powers' inverses. Finished
        chains (period, first block, block after the last) are added to ``chains``."""
        words, reach = len(sums) - 1, 2 * self.low - 1 + self.size
        until = words // self.size if last else (words - reach) // self.size + 1
        rows = until - self.passed
        if rows > 0:
            start = self.passed * self.size
            hashes = (sums[start + self.size:] - sums[start:-self.size]) * inverse[:words - self.size + 1 - start]
            missing = (rows - 1) * self.size + 2 * self.low - len(hashes)
            ahead = np.concatenate([hashes, np.zeros(max(0, missing), dtype=np.uint64)])[self.low:]
            ahead = np.lib.stride_tricks.sliding_window_view(ahead, self.low)[::self.size][:rows]
            back = np.concatenate([(self.since >= 0)[None], ahead == hashes[::self.size][:rows, None]])
            if back.any():
                self._link(back)
            self.passed = until
        if last and (self.since >= 0).any():
            self._link(np.stack([self.since >= 0, np.zeros(self.low, dtype=bool)]))

    def _link(self, back: np.ndarray) -> None:
        column, row = np.nonzero((back[1:] != back[:-1]).T)
        begins = back[row + 1, column]
        open_ = np.flatnonzero(self.since >= 0)
        columns = np.concatenate([open_, column[begins]])
        blocks = np.concatenate([self.since[open_], row[begins] + self.passed])
        order = np.lexsort((blocks, columns))
        columns, blocks = columns[order], blocks[order]
        going_on = np.append(columns[1:] != columns[:-1], True)[:len(columns)] & back[-1, columns]
        self.since = np.full(self.low, -1)
        self.since[columns[going_on]] = blocks[going_on]
        ended = ~going_on
        self.chains.append(np.stack([columns[ended] + self.low, blocks[ended], row[~begins] + self.passed], axis=1))


class RunFinder:
    """Runs of at least ``repeats`` periods and ``min_words`` words in a text that arrives piece by piece.

    ``longest`` is the length up to which stretches are expected; it only saves catchers that would wait in vain."""

    def __init__(self, repeats: int = 4, min_words: int = 6, longest: int = 1 << 62):
        if repeats < 2:
            raise ValueError("a run has at least two periods")
        self.repeats, self.min_words, self.longest = repeats, min_words, longest
        self.words = np.zeros(0, dtype=np.int64)
        self.sums = np.zeros(1, dtype=np.uint64)
        self.catchers: list[Catchers] = []

    def append(self, words: np.ndarray, last: bool = False) -> None:
        """Add words (numbers, equal for equal words) and let all catchers see them."""
        self.words = np.concatenate([self.words, words])
        n = len(self.words)
        mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        mixed ^= mixed >> np.uint64(32)
        added = np.cumsum(mixed * powers(BASE, n)[n - len(words):], dtype=np.uint64) + self.sums[-1]
        self.sums = np.concatenate([self.sums, added])
        while self.repeats << len(self.catchers) <= min(n, self.longest):
            self.catchers.append(Catchers(1 << len(self.catchers)))
        inverse = powers(pow(BASE, -1, 1 << 64), n + 1)
        for catchers in self.catchers:
            catchers.advance(self.sums, inverse, last)

    def runs(self) -> np.ndarray:
        """All runs as rows of start, length and smallest period, by start and then period. No text may follow."""
        runs = np.zeros((0, 3), dtype=np.int64)
        for catchers in self.catchers:
            if not catchers.chains:
                continue
            period, first, after = np.concatenate(catchers.chains).T
            start, end = first * catchers.size, after * catchers.size + period
            long = end - start + 2 * (catchers.size - 1) >= np.maximum(self.min_words, self.repeats * period)
            start, end, period = start[long], end[long], period[long]
            if len(runs):
                # A stretch inside a run of a shorter period has this period only as a multiple of that one,
                # if it is as long as both together.
                ends = runs[:, 0] + runs[:, 1]
                furthest = np.maximum.accumulate(np.where(ends == np.maximum.accumulate(ends), np.arange(len(runs)), 0))
                before = np.searchsorted(runs[:, 0], start, side="right") - 1
                around = furthest[before]
                known = (before >= 0) & (ends[around] >= end) & (end - start >= period + runs[around, 2])
                start, end, period = start[~known], end[~known], period[~known]
            found = {run for s, e, p in zip(start.tolist(), end.tolist(), period.tolist()) for run in self._stretches(s, e, p, catchers.size)}
            if found:
                found = {(s, n): p for s, n, p in sorted(found, key=lambda r: -r[2])}
                new = np.array([(*k, p) for k, p in found.items()], dtype=np.int64)
                if len(runs):
                    new = new[~np.isin(new[:, 0] + 1j * new[:, 1], runs[:, 0] + 1j * runs[:, 1])]
                runs = np.concatenate([runs, new])
                runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
        return runs

    def _stretches(self, start: int, end: int, period: int, size: int) -> Iterator[tuple[int, int, int]]:
        """The run that a chain of blocks belongs to, if it is long enough, found by comparing words."""
        low, high = max(0, start - size), min(len(self.words), end + size)
        same = np.concatenate([[False], self.words[low:high - period] == self.words[low + period:high], [False]])
        if not same[start - low + 1:end - period - low + 1].all():
            # Different blocks had one hash, so look through the whole text.
            low, same = 0, np.concatenate([[False], self.words[:-period] == self.words[period:], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
        for a, b in edges.tolist():
            if b - a + period >= max(self.min_words, self.repeats * period):
                yield a + low, b - a + period, period


def find_runs(codes: np.ndarray, starts: np.ndarray, repeats: int = 4, min_words: int = 6, piece: int = 1 << 18) -> np.ndarray:
    """Rows of start, length and smallest period for every run in texts that lie one after the other.

    Text ``d`` holds the words ``codes[starts[d]:starts[d + 1]]``. All texts are one stream, with a word
    between them that occurs nowhere else."""
    breaks = -2 - np.arange(len(starts) - 1)
    stream = np.insert(codes.astype(np.int64), starts[1:], breaks)
    finder = RunFinder(repeats, min_words, int(np.diff(starts).max(initial=0)))
    for start in range(0, len(stream), piece):
        finder.append(stream[start:start + piece], last=start + piece >= len(stream))
    runs = finder.runs()
    runs[:, 0] -= np.searchsorted(starts[1:] + np.arange(len(starts) - 1), runs[:, 0])  # breaks before it
    return runs


def repeated_words(runs: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a run after its first period."""
    steps = np.zeros(n + 1, dtype=np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(steps[:-1]) > 0


def collapse_runs(docs: DataFrame, repeats: int = 4, min_words: int = 6) -> DataFrame:
    """``doc_id``, ``runs`` (start, length and period of every run, by start and then period) and ``text``: the
    words joined by one space, of every run only the first period.

    Words are separated by space and U+0009 to U+000D; a null text has none. Rows are handled one by one, so
    null and repeated ids are kept as they are. Other columns of ``docs`` are ignored.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(run)), ("text", pa.string())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 4 << 20):
            words = split_words(batch.column(1))
            runs = find_runs(words.codes, words.starts, repeats, min_words)
            kept = ~repeated_words(runs, len(words.codes))
            left = np.concatenate([[0], np.cumsum(kept)])[words.starts]
            texts = pa.LargeListArray.from_arrays(left, words.vocabulary.take(pa.array(words.codes[kept])))
            firsts = np.searchsorted(runs[:, 0], words.starts)
            runs[:, 0] -= words.starts[np.searchsorted(words.starts, runs[:, 0], side="right") - 1]
            found = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], fields=list(run))
            columns = [batch.column(0), pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), found), pc.binary_join(texts, " ").cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        collapse, "doc_id long, runs array<struct<start long, length long, period long>>, text string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one with the most periods, and digests of all runs and of the
    text without them."""
    found = collapse_runs(docs)
    # Exact: a / b > c / d for whole numbers, without division.
    more = "(x, y) -> CASE WHEN x.length * y.period != y.length * x.period THEN IF(x.length * y.period > y.length * x.period, -1, 1) " \
           "WHEN x.start != y.start THEN IF(x.start < y.start, -1, 1) WHEN x.period != y.period THEN IF(x.period < y.period, -1, 1) ELSE 0 END"
    best = found.withColumn("best", F.get(F.expr(f"array_sort(runs, {more})"), 0))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"), F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))
