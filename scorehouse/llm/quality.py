"""Quality rules for documents, in Spark SQL functions only.

Besides rules on a document's own words, lines that many documents of one host repeat (navigation,
notices, templates) are removed, and a document that consists mostly of such lines is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorehouse.sources.tables import read_table

SPACE = " \t\n\x0b\f\r"
WINDOW = 8
SYMBOLS = "#*$%&|<>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def plain_line(line: Column) -> Column:
    """A line as it is compared with others: lower case and without white space at its ends."""
    return F.btrim(F.lower(line), F.lit(SPACE))


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of ``WINDOW`` words that the text contains more than once."""
    def covered(places: Column) -> Column:
        step = lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW)))
        return F.aggregate(F.transform(places, step), F.lit(0), lambda total, x: total + x)

    def places(runs: Column) -> Column:
        by_hash = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twin = lambda s, x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"])
        return let(by_hash, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, i: F.coalesce(twin(s, x, i), F.lit(False))), lambda x: x["i"])))

    def count(runs: Column) -> Column:
        # Most texts repeat no run; a hash set tells, and only the others are sorted.
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(let(places(runs), covered))

    # Hashes of runs of 1, 2, 4 and 8 words, each made of two of the size before.
    def doubled(size: int) -> Callable[[Column], Column]:
        return lambda h: F.zip_with(h, F.slice(h, size + 1, F.size(h)), lambda x, y: F.xxhash64(x, y))

    runs = F.transform(words, lambda w: F.xxhash64(w))
    for size in (1, 2, 4):
        runs = let(runs, doubled(size))
    whole = let(runs, lambda h: F.slice(h, F.lit(1), F.size(words) - WINDOW + 1))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(whole, count))


def measures_of(text: Column) -> Column:
    """A struct of the counts that the rules on a document's own words use; a null text has no words."""
    text = F.coalesce(text, F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    counts = lambda w: {
        "n_words": F.size(w), "word_chars": F.length(F.array_join(w, "")), "n_chars": F.length(text),
        "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")),
        "n_dup_lines": let(filled, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))), "n_repeat_words": repeated_words(w)}
    return let(words_of(text), lambda w: F.struct(*[count.cast("long").alias(name) for name, count in counts(w).items()]))


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of ``measures_of`` for every row."""
    return docs.select("doc_id", measures_of(F.col("text")).alias("own")).select("doc_id", "own.*")


def line_key(line: Column) -> Column:
    return F.xxhash64(plain_line(line))


def frequent_lines(docs: DataFrame, min_docs: int = 5, min_share: float = 0.005) -> DataFrame:
    """``source`` and ``line`` (a ``line_key``) of lines that recur in more than ``min_docs`` documents
    and more than ``min_share`` of the documents of one source.

    Documents with the same whole text count as one, so that a text which was merely collected many
    times does not look like a template. A null source is a source like others.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    seen = docs.select(F.coalesce("source", F.lit("")).alias("source"), F.xxhash64("text").alias("document"),
                       F.explode(F.array_distinct(F.transform(lines, line_key))).alias("line")).distinct()
    counts = seen.groupBy("source", "line").count().where(F.col("count") > min_docs)
    sizes = docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(F.count("*").alias("docs"))
    return counts.join(sizes, "source").where(F.col("count") > min_share * F.col("docs")).select("source", "line")


def row_key() -> Column:
    """Equal for rows with the same id, source and text, which are judged alike; never null."""
    return F.xxhash64("doc_id", "source", "text")


def template_lines(docs: DataFrame, **limits: float) -> DataFrame:
    """``row`` (a ``row_key``), ``lines`` (keys of its frequent lines) and ``template_chars`` (characters
    in them), once for each key that has some."""
    lines = docs.select(row_key().alias("row"), F.coalesce("source", F.lit("")).alias("source"), F.posexplode(F.split("text", "\n")).alias("pos", "text"))
    lines = lines.select("row", "source", "pos", line_key(F.col("text")).alias("line"), F.length("text").alias("chars")).where("chars > 0")
    found = lines.join(frequent_lines(docs, **limits), ["source", "line"])
    # A set, as rows that are equal send the same lines.
    found = found.groupBy("row").agg(F.collect_set(F.struct("pos", "line", "chars")).alias("found"))
    return found.select("row", F.col("found.line").alias("lines"), F.aggregate("found.chars", F.lit(0).cast("long"), lambda total, n: total + n).alias("template_chars"))


def with_verdict(docs: DataFrame, min_words: int = 20, max_repeated: float = 0.3, max_template: float = 0.7, **limits: float) -> DataFrame:
    """Every row of ``docs`` with a struct ``__own`` (its measures), ``__template`` (keys of its frequent
    lines, or null), ``__template_chars``, ``__failed`` and ``__kept``.

    Only the frequent lines come from a join, so rows without an id or with the same id stay as they are."""
    template = template_lines(docs, **limits).select(F.col("row").alias("__row"), F.col("lines").alias("__template"), F.col("template_chars").alias("__chars"))
    judged = docs.withColumns({"__row": row_key(), "__own": measures_of(F.col("text"))}).join(template, "__row", "left")
    judged = judged.withColumn("__template_chars", F.coalesce("__chars", F.lit(0)))
    judged = judged.withColumn("__failed", F.expr(
        f"__own.n_words < {min_words} or 100 * __own.n_repeat_words > {round(100 * max_repeated)} * __own.n_words"))
    return judged.withColumn("__kept", ~F.col("__failed") & (F.col("__template_chars") <= max_template * F.col("__own.n_chars")))


def judge_documents(docs: DataFrame, **limits: float) -> DataFrame:
    """One row per document: its measures, ``template_chars``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated`` of them in repeated
    runs. Of the others, those are rejected whose characters are template lines to more than ``max_template``.
    """
    return with_verdict(docs.select("doc_id", "source", "text"), **limits).select(
        "doc_id", "__own.*", F.col("__template_chars").alias("template_chars"), F.col("__failed").alias("base_failed"), F.col("__kept").alias("kept"))


def apply_quality_rules(docs: DataFrame, **limits: float) -> DataFrame:
    """The documents that pass the rules, without their template lines; all columns are kept."""
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("__template", line_key(line))), "\n")
    kept = with_verdict(docs, **limits).where("__kept")
    return kept.withColumn("text", F.when(F.col("__template").isNull(), F.col("text")).otherwise(rest)).select(*[f"`{c}`" for c in docs.columns])


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    return judge_documents(read_table(spark, base, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "template_chars")
