"""Mine phrases: words that stand together more often than their own frequencies explain.

Every slice of the corpus gets an FM-index over word numbers, for the text and for the text read backwards. A
phrase is an interval of either index. From the words that stand before or after it, one step finds all its
extensions with their counts and both their intervals, so phrases grow one word at a time at either end. Counts
of slices add up to those of the corpus.

The number of different phrases grows quickly with their length, so lengths are counted one after the other,
and only phrases are extended whose parts are frequent in the whole corpus. A bit set of fixed size tells the
tasks which are. Two phrases may share a bit: a rare one is then counted too, and dropped by its sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorehouse.llm.words import text_slices
from scorehouse.session import shared_dir
from scorehouse.sources.tables import read_table

BREAKS = b".,;:!?\n\v\f\r"
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + b"\t" + BREAKS, bytes(range(97, 123)) + b" " + b"\n" * len(BREAKS))
FILTER_BITS = 1 << 25
TURN = 21


def words_and_breaks(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All words of the texts as places in a vocabulary, whose first entry stands for the breaks that no phrase crosses.

    Letters A to Z are lower-cased. Words are separated by spaces and tabs; punctuation, line ends and the ends
    of texts are breaks."""
    joined = "\n".join(["", *(t or "" for t in texts.to_pylist()), ""]).encode("utf-8", "surrogatepass")
    plain = pa.array([joined.translate(_PLAIN).replace(b"\n", b" \n ")], pa.large_binary()).cast(pa.large_string())
    tokens = pc.split_pattern(plain, " ").flatten()
    encoded = pa.concat_arrays([pa.array(["\n", ""], pa.large_string()), tokens]).dictionary_encode()
    codes = encoded.indices.to_numpy()[2:]
    codes = codes[codes != 1]
    return np.maximum(codes - 1, 0), pa.concat_arrays([encoded.dictionary[:1], encoded.dictionary[2:]])


def stable_order(values: np.ndarray) -> np.ndarray:
    """Places of the values in ascending order, equal ones as they were. Values are below 2**32."""
    order = np.argsort(values.astype(np.uint16), kind="stable")
    high = (values >> 16).astype(np.uint16)
    return order[np.argsort(high[order], kind="stable")] if high.any() else order


class Index:
    """Places of a text, sorted by the words that follow, with the word before each of them."""

    def __init__(self, text: np.ndarray, depth: int):
        order = np.arange(len(text))
        for ahead in range(depth - 1, -1, -1):
            order = order[stable_order(np.roll(text, -ahead)[order])]
        self.before = text[order - 1].astype(np.int64)

    @cached_property
    def ranks(self) -> np.ndarray:
        """Words and places of ``before`` as numbers, in ascending order."""
        places = stable_order(self.before)
        return self.before[places] * len(self.before) + places

    def step(self, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where the intervals begin that hold a phrase with ``word`` put before it; its own begins at ``place``."""
        return np.searchsorted(self.ranks, word * len(self.before) + place)


class Phrases:
    """All phrases of one length that occur in a text: their ``words`` (a row for each), their ``counts`` and where
    their intervals begin in the two indexes."""

    def __init__(self, text: np.ndarray, vocabulary: int, depth: int):
        """The single words of a text, with indexes for phrases of up to ``depth`` words."""
        self.text, self.depth, self.sides = text, depth, {}
        counts = np.bincount(text, minlength=vocabulary)
        begins = np.cumsum(counts) - counts
        self.words, self.counts, self.begins = np.arange(vocabulary)[:, None], counts, [begins, begins]
        self.keep(np.arange(vocabulary) > 0)

    def keep(self, chosen: np.ndarray) -> None:
        self.words, self.counts, self.begins = self.words[chosen], self.counts[chosen], [b[chosen] for b in self.begins]

    def index(self, back: bool) -> Index:
        """The index by which phrases grow at their start, or the one by which they grow at their end."""
        if back not in self.sides:
            self.sides[back] = Index(self.text if back else self.text[::-1], self.depth)
        return self.sides[back]

    def extend(self, back: bool) -> None:
        """Replace the phrases by all that have one word more: before them if ``back``, else after them. The two take turns."""
        index = self.index(back)
        near, far = self.begins if back else self.begins[::-1]
        phrase = np.repeat(np.arange(len(near)), self.counts)
        place = np.arange(len(phrase)) + np.repeat(near - (np.cumsum(self.counts) - self.counts), self.counts)
        found = np.sort(phrase * len(index.before) + index.before[place])
        first = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else np.zeros(0, dtype=np.int64)
        counts = np.diff(np.append(first, len(found)))
        phrase, word = np.divmod(found[first], max(1, len(index.before)))
        # In the other index the extensions of a phrase follow each other, sorted by the new word.
        ahead = far[phrase] + first - (np.cumsum(self.counts) - self.counts)[phrase]
        added = [word[:, None], self.words[phrase]]
        self.words, self.counts = np.concatenate(added if back else added[::-1], axis=1), counts
        if self.words.shape[1] < self.depth:
            # The next word comes at the other end, so this side's intervals matter only if another one follows it.
            begins = [index.step(word, near[phrase]) if self.words.shape[1] + 1 < self.depth else ahead, ahead]
            self.begins = begins if back else begins[::-1]
        else:
            self.begins = []  # the longest phrases are not extended
        self.keep(word > 0)


def phrase_hashes(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One number for each row of words, from the hashes of the words."""
    total = np.zeros(len(words), dtype=np.uint64)
    for column in words.T:
        total = (total << np.uint64(TURN) | total >> np.uint64(64 - TURN)) ^ hashes[column]
    return total


class Known:
    """A bit set of the phrases that are frequent in the whole corpus, and perhaps some others."""

    def __init__(self):
        self.bits = np.zeros(FILTER_BITS // 64, dtype=np.uint64)

    def add(self, phrases: DataFrame) -> None:
        """Set the bits of the phrases in column ``phrase``."""
        turn = lambda h: F.shiftleft(h, TURN).bitwiseOR(F.shiftrightunsigned(h, 64 - TURN))
        value = F.aggregate(F.split("phrase", " "), F.lit(0).cast("long"), lambda h, w: turn(h).bitwiseXOR(F.xxhash64(w)))
        bit = F.pmod(value, F.lit(FILTER_BITS))  # a power of two, so the sign is no matter
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
        words = phrases.groupBy(F.floor(bit / 64).alias("word")).agg(F.bit_or(mask).alias("mask"))
        found = words.toArrow()  # at most FILTER_BITS / 64 rows
        self.bits[found["word"].to_numpy()] |= found["mask"].to_numpy().view(np.uint64)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        bit = hashes % np.uint64(FILTER_BITS)
        return (self.bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def _without_rare(text: np.ndarray, hashes: np.ndarray, known: Known, pairs: bool) -> np.ndarray:
    """The text with breaks for words that aren't known and, with ``pairs``, between two words that aren't known as a
    pair. Words that stand alone go too, and of breaks that follow each other one stays."""
    text = np.where(known.holds(hashes)[text], text, 0)
    if pairs:
        apart = ~known.holds(phrase_hashes(hashes, np.stack([text[:-1], text[1:]], axis=1))) & (text[:-1] > 0) & (text[1:] > 0)
        text = np.insert(text, np.flatnonzero(apart) + 1, 0)
    alone = np.zeros(len(text), dtype=bool)
    alone[1:-1] = (text[:-2] == 0) & (text[2:] == 0)
    text = np.where(alone, 0, text)
    return text[np.append(True, (text[1:] > 0) | (text[:-1] > 0))]


def slice_phrases(texts: pa.Array, length: int, known: Known) -> tuple[pa.Array, np.ndarray]:
    """The phrases of ``length`` words in these texts whose parts are known, and how often each occurs."""
    text, vocabulary = words_and_breaks(texts)
    if length == 1:
        return vocabulary[1:], np.bincount(text, minlength=len(vocabulary))[1:]
    hashes = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in vocabulary.cast(pa.large_binary()).to_pylist()), dtype=np.uint64, count=len(vocabulary))
    text = _without_rare(text, hashes, known, length > 2)
    used = np.bincount(text, minlength=len(vocabulary)) > 0
    text, hashes, vocabulary = (np.cumsum(used) - 1)[text], hashes[used], vocabulary.filter(pa.array(used))
    phrases = Phrases(text, len(vocabulary), length)
    for size in range(2, length + 1):
        phrases.extend(back=size % 2 == 1)
        if size > 2:
            phrases.keep(known.holds(phrase_hashes(hashes, phrases.words[:, 1:])) & known.holds(phrase_hashes(hashes, phrases.words[:, :-1])))
    return pc.binary_join_element_wise(*(vocabulary.take(pa.array(c)) for c in phrases.words.T), pa.scalar(" ", pa.large_string())), phrases.counts


def phrase_counts(docs: DataFrame, length: int, known: Known) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` for the phrases of ``length`` words. With single words comes a row without a phrase
    that counts all words of a language."""
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 12 << 20):
            for lang in pc.unique(batch.column(0)).to_pylist():
                phrases, counts = slice_phrases(batch.column(1).filter(pc.equal(batch.column(0), lang)), length, shared.value)
                if length == 1:
                    phrases, counts = pa.concat_arrays([phrases, pa.nulls(1, phrases.type)]), np.append(counts, counts.sum())
                yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang, pa.string()), len(phrases)), phrases.cast(pa.string()), pa.array(counts, pa.int64())], schema=schema)

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` (its occurrences) of all phrases of up to ``max_words`` words with ``min_count`` occurrences
    in a language, and for each language a row without a phrase that counts all words."""
    shared_dir(docs.sparkSession)
    known, levels = Known(), []
    for length in range(1, max_words + 1):
        levels.append(phrase_counts(docs, length, known).where((F.col("n") >= min_count) | F.col("phrase").isNull()).checkpoint())
        if length < max_words:
            known.add(levels[-1].where("phrase is not null"))
    return reduce(DataFrame.union, levels)


def mine_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10, covered: int = 50, limit: int = 2000) -> DataFrame:
    """The ``limit`` best phrases of two or more words in each language.

    ``a`` is a phrase's number of occurrences, ``l`` and ``r`` those of its two parts at the cut where they explain
    most of it, ``n`` the language's number of words and ``score`` a million times ``a * a / (l * r)``, rounded
    down. A phrase is left out if ``covered`` per cent of its occurrences lie in one longer phrase. Texts without a
    language count as ``und``; null texts have no words. Other columns than ``text`` and ``lang`` are ignored.
    """
    counts = frequent_phrases(docs, max_words, min_count)
    parts = counts.where("phrase is not null").select("lang", "phrase", "n")
    phrases = parts.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words")).where(F.size("words") > 1)
    piece = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", piece(F.lit(1), F.col("cut")).alias("left"), piece(F.col("cut") + 1, F.size("words")).alias("right"))
    cuts = cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"]).join(parts.toDF("lang", "right", "r"), ["lang", "right"])
    wide = lambda c: f"cast({c} as decimal(15, 0))"  # products pass 64 bits
    cuts = cuts.withColumn("score", F.expr(f"cast(1000000 as decimal(7, 0)) * {wide('a')} * {wide('a')} div ({wide('l')} * {wide('r')})"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    places = F.expr("""flatten(transform(sequence(2, greatest(2, size(words) - 1)), s ->
        transform(sequence(1, size(words) - s + 1), i -> array_join(slice(words, i, s), ' '))))""")
    longer = phrases.where(F.size("words") > 2).select("lang", F.explode(places).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("inside"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(f"inside is null or 100 * inside < {covered} * a")
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    top = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
    sizes = counts.where("phrase is null").select("lang", "n")  # a row for each language
    return top.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")


def document_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The best phrases of each language in all documents."""
    return mine_phrases(read_table(spark, base, "documents"))
