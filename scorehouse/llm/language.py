"""Language identification that looks at whole words first.

A word seen in training is scored by its frequency in each language. An unseen word is scored by
the longest character n-grams known at each of its places, from ``MAX_GRAM`` characters down to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorehouse.llm.words import split_words, text_slices
from scorehouse.sources.tables import read_table

MAX_GRAM = 4
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~0123456789"
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Log frequencies per language: one row per known word, and per known n-gram of each length."""

    languages: list[str]
    words: pa.Array
    word_scores: np.ndarray
    gram_keys: list[np.ndarray]
    gram_scores: list[np.ndarray]


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """16 bits of every character of the words, each word closed by a blank, and every character's word."""
    lengths = np.fromiter((len(w) + 1 for w in words), dtype=np.int64, count=len(words))
    joined = (" ".join(words) + " ").encode("utf-32-le", "surrogatepass")
    return np.frombuffer(joined, dtype="<u4").astype(np.uint64) & np.uint64(0xFFFF), np.repeat(np.arange(len(words)), lengths)


def _gram_keys(codes: np.ndarray, n: int) -> np.ndarray:
    """The n characters from every place on as one number; places near the end read blanks."""
    padded = np.concatenate([codes, np.full(n, 32, dtype=np.uint64)])
    key = np.zeros(len(codes), dtype=np.uint64)
    for i in range(n):
        key = key << np.uint64(16) | padded[i:i + len(codes)]
    return key


def _log_share(counts: np.ndarray) -> np.ndarray:
    """Smoothed log frequency of each row within its column's total."""
    return np.log(counts + 0.5) - np.log(counts.sum(axis=0) + 0.5 * len(counts) + 1)


def build_model(languages: list[str], names: list[str], counts: np.ndarray) -> LanguageModel:
    """Fit the tables to lower-case words and their counts (a column per language). Words counted once in
    all are left to the n-grams, which generalise better than a single sighting."""
    codes, owner = _codes(names)
    gram_keys, gram_scores = [], []
    for n in range(1, MAX_GRAM + 1):
        keys, place = np.unique(_gram_keys(codes, n), return_inverse=True)
        sums = np.stack([np.bincount(place, weights=counts[owner, k], minlength=len(keys)) for k in range(len(languages))], axis=1)
        gram_keys.append(keys)
        gram_scores.append(_log_share(sums))
    known = counts.sum(axis=1) > 1
    return LanguageModel(languages, pa.array([w for w, k in zip(names, known) if k], pa.string()), _log_share(counts[known]),
                         gram_keys, gram_scores)


def word_scores(model: LanguageModel, words: pa.Array) -> np.ndarray:
    """Log-likelihood of each lower-case word in each language; a word without text scores zero."""
    places = pc.fill_null(pc.index_in(words, value_set=model.words), -1).to_numpy()
    scores = np.zeros((len(words), len(model.languages)))
    scores[places >= 0] = model.word_scores[places[places >= 0]]
    unseen = np.flatnonzero((places < 0) & (pc.utf8_length(words).to_numpy() > 0))
    if len(unseen) == 0:
        return scores
    codes, owner = _codes(words.take(pa.array(unseen)).to_pylist())
    letter = codes != 32
    found = np.zeros((len(codes), len(model.languages)))
    open_ = np.flatnonzero(letter)
    for keys, table, n in zip(reversed(model.gram_keys), reversed(model.gram_scores), range(MAX_GRAM, 0, -1)):
        wanted = _gram_keys(codes, n)[open_]
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        hit = keys[at] == wanted
        found[open_[hit]] = table[at[hit]] / n
        open_ = open_[~hit]
    for k in range(len(model.languages)):
        scores[unseen, k] = np.bincount(owner, weights=found[:, k], minlength=len(unseen))
    return scores


def fit_language_model(labelled: DataFrame, max_docs: int = 2000, seed: int = 7) -> LanguageModel:
    """Fit a model to labelled documents (``doc_id``, ``text``, ``lang``).

    About ``max_docs`` documents of each language are used, chosen by a hash of their id; that bounds
    the tables, which every task receives. Rows without a language or text teach nothing.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, size in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, max_docs / size)).otherwise(share)
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    words = labelled.where(draw < share).select("lang", F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("word"))
    words = words.select("lang", F.btrim("word", F.lit(PUNCTUATION)).alias("word")).where("word != ''")
    languages = sorted(sizes)
    counts = [F.count_if(F.col("lang") == lang).alias(f"n{i}") for i, lang in enumerate(languages)]
    table = words.groupBy("word").agg(*counts).toArrow()
    columns = [table.column(f"n{i}").to_numpy().astype(float) for i in range(len(languages))]
    return build_model(languages, table.column("word").to_pylist(), np.stack(columns, axis=1) if columns else np.zeros((0, 0)))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the winner's probability) per document.

    A null text, or one without a letter, is ``und`` with score 0, as is every text under a model
    fitted to nothing. Only ``doc_id`` and ``text`` are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in text_slices(batches, "text", 16 << 20):
            texts = batch.column(1)
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if not m.languages:
                lettered[:] = False
                m_languages, best, top = [UNDETERMINED], np.zeros(len(texts), dtype=int), np.zeros(len(texts))
            else:
                words = split_words(texts)
                plain = pc.utf8_trim(pc.utf8_lower(words.vocabulary), PUNCTUATION)
                scores = word_scores(m, plain)
                sums = np.stack([np.concatenate([[0.0], np.cumsum(scores[words.codes, k])]) for k in range(len(m.languages))], axis=1)
                total = sums[words.starts[1:]] - sums[words.starts[:-1]]
                m_languages, best = m.languages, total.argmax(axis=1)
                top = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            names = [m_languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(np.where(lettered, top, 0.0))], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, chosen by id, that a model never learns from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document, by a model fitted to documents that are not held out."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    return identify_language(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
