"""Retrieval-QA results: per-language summaries, their import as measures, and the pivot back.

The per-question results (``rag_results``) are summarised per language, the summary
is melted into twelve measures per language (creating the metric, dataset and
observation rows they hang from), and the measures can be pivoted back into the
summary to prove the import lost nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorehouse.functions.numbers import decimal_or_null, nan_to_null, unit_interval_or_null
from scorehouse.functions.text import strip_ws
from scorehouse.operators.keys import ensure_link, get_or_create
from scorehouse.operators.merge import conform_to, update_by_key
from scorehouse.operators.ordinals import assign_ids_above
from scorehouse.operators.reshape import conditional_aggregate, melt
from scorehouse.plans.common import ensure_datashape, ensure_parent, job_warehouse, utc_now_text, write_report
from scorehouse.schema import ELEMENT, MEASURE, METRIC, OBSERVATION
from scorehouse.sources.tables import read_table
from scorehouse.sources.warehouse import Warehouse

SCORES = ["answer_relevancy", "context_precision", "context_recall", "faithfulness", "noise_sensitivity"]
SUMMARY_COLUMNS = ["total_rows_lang", "unique_strategies_lang"] + [
    f"{kind}_{s}" for s in SCORES for kind in ("avg", "count")
]


# Data shape of a retrieval QA dataset: the scores it holds, each a ratio in [0, 1].
QA_SHAPE = '{"scores": ["answer_relevancy", "context_precision", "context_recall", "faithfulness", "noise_sensitivity"], "range": [0, 1]}'


def summary_unit(metric: str) -> str:
    """Unit of a summary metric: means are ratios, everything else counts."""
    return "ratio" if metric.startswith("avg_") else "count"


def normal_language(c="language"):
    return F.upper(strip_ws(c))


# ---------------------------------------------------------------------------
# language_summary
# ---------------------------------------------------------------------------

LANGUAGE_SUMMARY_SQL = """
SELECT upper(regexp_replace(language, '^\\s+|\\s+$', '', 'g')) AS language,
       count(*) AS total_rows_lang,
       count(DISTINCT strategy) AS unique_strategies_lang,
       avg(CASE WHEN NOT isnan(answer_relevancy) THEN answer_relevancy END) AS avg_answer_relevancy,
       count(CASE WHEN NOT isnan(answer_relevancy) THEN answer_relevancy END) AS count_answer_relevancy,
       avg(CASE WHEN NOT isnan(context_precision) THEN context_precision END) AS avg_context_precision,
       count(CASE WHEN NOT isnan(context_precision) THEN context_precision END) AS count_context_precision,
       avg(CASE WHEN NOT isnan(context_recall) THEN context_recall END) AS avg_context_recall,
       count(CASE WHEN NOT isnan(context_recall) THEN context_recall END) AS count_context_recall,
       avg(CASE WHEN NOT isnan(faithfulness) THEN faithfulness END) AS avg_faithfulness,
       count(CASE WHEN NOT isnan(faithfulness) THEN faithfulness END) AS count_faithfulness,
       avg(CASE WHEN NOT isnan(noise_sensitivity) THEN noise_sensitivity END) AS avg_noise_sensitivity,
       count(CASE WHEN NOT isnan(noise_sensitivity) THEN noise_sensitivity END) AS count_noise_sensitivity
FROM rag_results
WHERE language IS NOT NULL
GROUP BY 1
"""


def summarize_languages(rag: DataFrame) -> DataFrame:
    """One row per language (trimmed, upper-cased; NULL left out): rows, distinct strategy
    texts, and the mean and count of each score over values neither NULL nor NaN."""
    aggs = [F.count(F.lit(1)).alias("total_rows_lang"),
            F.count_distinct("strategy").alias("unique_strategies_lang")]
    for s in SCORES:
        valid = nan_to_null(s)
        aggs += [F.avg(valid).alias(f"avg_{s}"), F.count(valid).alias(f"count_{s}")]
    return (rag.where(F.col("language").isNotNull())
            .groupBy(normal_language().alias("language"))
            .agg(*aggs)
            .select("language", *SUMMARY_COLUMNS))


def language_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per-language summary of the per-question retrieval QA results."""
    return summarize_languages(read_table(spark, base, "rag_results"))


# ---------------------------------------------------------------------------
# import_language_summary
# ---------------------------------------------------------------------------

@dataclass
class ImportResult:
    measures: DataFrame      # dataset_name, metric_name, unit, value
    observations: DataFrame  # language, obs_id of the observations the measures hang from
    measure_ids: DataFrame   # measure_id of every appended measure


def ensure_metrics(wh: Warehouse, names_units: DataFrame, family: str, category: str | None) -> DataFrame:
    """Metric id per ``metric_name`` among direct metrics, creating missing ones (with their
    ``direct`` subtype row and, given a category, its link). Returns ``metric_name, metric_id``."""
    metrics = wh.read(METRIC)
    direct_key = F.when(F.lower("type_spec") == "direct", F.col("name"))
    mapping = get_or_create(names_units, "metric_name", metrics, direct_key, "metric_id")
    created = (mapping.where("created").join(names_units, "metric_name")
               .select("metric_id", F.col("metric_name").alias("name"), F.col("unit").alias("description"),
                       F.lit("direct").alias("type_spec"), F.lit(family).alias("family")))
    wh.append(METRIC, created)
    direct_rows = mapping.select(F.col("metric_id").alias("id")).join(wh.read("direct"), "id", "left_anti")
    wh.append("direct", direct_rows)
    if category:
        cat_id = ensure_parent(wh, "metriccategory", {"name": category}, {"description": f"{category} metrics"})
        pairs = mapping.select(F.col("metric_id").alias("metrics"), F.lit(cat_id).cast("bigint").alias("category"))
        wh.append("metriccategory_metric", ensure_link(pairs, wh.read("metriccategory_metric"), ["metrics", "category"]))
    return mapping.select("metric_name", "metric_id")


def ensure_datasets(wh: Warehouse, languages: DataFrame, project_id: int, language_col: str = "language",
                    describe: str = "dataset for ", datashape_id: int | None = None) -> DataFrame:
    """A dataset element named ``Lang=<language>`` and its dataset row, sharing one id, per language.

    The parent is the lowest element with that exact name whose type is ``dataset`` in
    any case; missing parents get new ids in ascending language order; a parent without a
    dataset row gets one. Returns ``language, dataset_id, parent_created, child_created``.
    """
    langs = languages.select(F.col(language_col).alias("language")).where(F.col("language").isNotNull()).distinct()
    named = langs.withColumn("dataset_name", F.concat(F.lit("Lang="), F.col("language")))
    elements = wh.read(ELEMENT)
    key = F.when(F.lower("type_spec") == "dataset", F.col("name"))
    mapping = get_or_create(named.select("dataset_name", "language"), "dataset_name", elements, key, "element_id",
                            order=["language"])
    new_parents = (mapping.where("created").join(named, "dataset_name")
                   .select("element_id", F.col("dataset_name").alias("name"),
                           F.concat(F.lit(describe), F.col("language")).alias("description"),
                           F.lit("dataset").alias("type_spec"), F.lit(project_id).cast("bigint").alias("project_id")))
    wh.append(ELEMENT, new_parents)
    children = (mapping.select(F.col("element_id").alias("id"), "dataset_name")
                .join(wh.read("dataset").select("id"), "id", "left_anti").checkpoint())
    wh.append("dataset", children.select("id", F.lit("rag").alias("source"), F.lit("1").alias("version"),
                                         F.lit(None).cast("string").alias("licensing"),
                                         F.lit("Test").alias("dataset_type"), F.lit(datashape_id).cast("bigint").alias("datashape_id")))
    flagged = mapping.join(children.select("dataset_name", F.lit(True).alias("child_created")), "dataset_name", "left")
    return flagged.join(named, "dataset_name").select(
        "language", F.col("element_id").alias("dataset_id"), F.col("created").alias("parent_created"),
        F.coalesce("child_created", F.lit(False)).alias("child_created"), "dataset_name")


def ensure_observations(wh: Warehouse, named: DataFrame, description: str, observer: str, when: str,
                        eval_id: int | None, tool_id: int | None) -> DataFrame:
    """Observation id per ``obs_name`` (exact), creating missing ones with the given
    ``dataset_2_id``. ``named`` has ``obs_name, dataset_2_id``; returns it with ``obs_id``."""
    obs = wh.read(OBSERVATION)
    mapping = get_or_create(named.select("obs_name"), "obs_name", obs, F.col("name"), "obs_id")
    created = (mapping.where("created").join(named, "obs_name")
               .select("obs_id", F.col("obs_name").alias("name"), F.lit(description).alias("description"),
                       F.lit(observer).alias("observer"), F.lit(when).alias("when_observed"), "dataset_2_id",
                       F.lit(eval_id).cast("bigint").alias("eval_id"), F.lit(tool_id).cast("bigint").alias("tool_id")))
    wh.append(OBSERVATION, created)
    return named.join(mapping.select("obs_name", "obs_id"), "obs_name")


def append_measure_rows(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Append measure rows (every measure column but the id) with new consecutive ids; returns them with ids.

    Fact rows are numbered in place (no sort): their ids must be unique and above the
    current maximum, not in any particular order.
    """
    measures = wh.read(MEASURE)
    numbered = assign_ids_above(rows, measures, "measure_id", None).checkpoint(eager=True)
    wh.append(MEASURE, numbered)
    return numbered


def import_summary(wh: Warehouse, summary: DataFrame, project: str = "retrieval-qa",
                   configuration: str = "retrieval-qa summary", tool: str = "retrieval-qa system",
                   category: str = "rag_summary", when: str | None = None) -> ImportResult:
    """Import a per-language summary as measures: parents first, then metrics, datasets,
    observations and finally the measures (one per language and summary column)."""
    when = when or utc_now_text()
    long = (melt(summary, ["language"], SUMMARY_COLUMNS, "metric_name", "value", cast="double")
            .withColumn("unit", F.when(F.col("metric_name").startswith("avg_"), "ratio").otherwise("count"))
            .withColumn("dataset_name", F.concat(F.lit("Lang="), F.col("language")))
            .checkpoint())
    project_id = ensure_parent(wh, "project", {"name": project}, {"status": "Created"})
    config_id = ensure_parent(wh, "configuration", {"name": configuration}, {"description": "per-language summary import"})
    eval_id = ensure_parent(wh, "evaluation", {"project_id": project_id, "config_id": config_id}, {"status": "Done"})
    tool_id = ensure_parent(wh, "tool_rows", {"name": tool}, {"source": "retrieval-qa", "version": "1"}, id_col="tool_id")
    names_units = long.select("metric_name", "unit").distinct()
    metric_map = ensure_metrics(wh, names_units, "rag_summary", category)
    shape_id = ensure_datashape(wh, QA_SHAPE)
    datasets = ensure_datasets(wh, long.select("language"), project_id, datashape_id=shape_id)
    named = datasets.select(F.concat(F.lit("retrieval-qa summary "), F.col("dataset_name")).alias("obs_name"),
                            F.col("dataset_id").alias("dataset_2_id"), "language")
    observations = ensure_observations(wh, named, "per-language retrieval QA summary", "import_language_summary",
                                       when, eval_id, tool_id)
    rows = (long.join(metric_map, "metric_name")
            .join(observations.select("language", "obs_id", "dataset_2_id"), "language")
            .select("metric_id", F.col("obs_id").alias("observation_id"), F.col("dataset_2_id").alias("measurand_id"),
                    F.col("value").cast("string").alias("value"), "unit", F.lit("").alias("error"),
                    F.lit(0.0).alias("uncertainty")))
    appended = append_measure_rows(wh, rows)
    return ImportResult(
        measures=long.select("dataset_name", "metric_name", "unit", "value"),
        observations=observations.select("language", "obs_id"),
        measure_ids=appended.select("measure_id"),
    )


IMPORT_LANGUAGE_SUMMARY_SQL = f"""
SELECT 'Lang=' || language AS dataset_name, metric_name,
       CASE WHEN metric_name LIKE 'avg_%' THEN 'ratio' ELSE 'count' END AS unit, CAST(value AS DOUBLE) AS value
FROM ({LANGUAGE_SUMMARY_SQL}) s
UNPIVOT INCLUDE NULLS (value FOR metric_name IN ({", ".join(SUMMARY_COLUMNS)}))
"""


def import_language_summary(spark: SparkSession, base: str) -> DataFrame:
    """Summarise retrieval QA results per language and import the summary as measures."""
    wh = job_warehouse(spark, base, "import_language_summary")
    summary = summarize_languages(read_table(spark, base, "rag_results"))
    return import_summary(wh, summary).measures


# ---------------------------------------------------------------------------
# pivot_by_unit, pivot_max, check_round_trip
# ---------------------------------------------------------------------------

def _language_measures(measures: DataFrame, metrics: DataFrame, elements: DataFrame) -> DataFrame:
    """Measures joined to metric and measurand element, for elements named ``Lang=...``."""
    m = metrics.select("metric_id", F.col("name").alias("metric_name"), F.col("description").alias("metric_unit"))
    e = (elements.where(F.col("name").startswith("Lang="))
         .select(F.col("element_id").alias("measurand_id"), F.replace(F.col("name"), F.lit("Lang="), F.lit("")).alias("language")))
    return measures.join(m, "metric_id").join(e, "measurand_id")


def pivot_summary(measures: DataFrame, metrics: DataFrame, elements: DataFrame) -> DataFrame:
    """Rebuild the per-language summary from measures: MAX for the two totals, AVG for
    means, SUM for counts, each matched on metric name and unit (= the metric's description)."""
    joined = _language_measures(measures, metrics, elements).where(F.col("metric_name").isin(SUMMARY_COLUMNS))
    num = decimal_or_null("value")
    fits = lambda name: (F.col("metric_name") == name) & (F.col("unit") == F.col("metric_unit"))
    columns = {}
    for name in SUMMARY_COLUMNS:
        fn = F.max if name in ("total_rows_lang", "unique_strategies_lang") else (F.avg if name.startswith("avg_") else F.sum)
        columns[name] = (fn, fits(name))
    return conditional_aggregate(joined, ["language"], num, columns).select("language", *SUMMARY_COLUMNS)


PIVOT_BY_UNIT_SQL = """
WITH j AS (
  SELECT replace(e.name, 'Lang=', '') AS language, mc.name AS metric_name, mc.description AS metric_unit, m.unit,
         CASE WHEN regexp_matches(regexp_replace(m.value, '^\\s+|\\s+$', '', 'g'),
                                  '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN CAST(regexp_replace(m.value, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS v
  FROM measure_rows m
  JOIN metric_catalog mc ON m.metric_id = mc.metric_id
  JOIN element_rows e ON m.measurand_id = e.element_id
  WHERE e.name LIKE 'Lang=%'
    AND mc.name IN ('total_rows_lang','unique_strategies_lang','avg_answer_relevancy','count_answer_relevancy',
                    'avg_context_precision','count_context_precision','avg_context_recall','count_context_recall',
                    'avg_faithfulness','count_faithfulness','avg_noise_sensitivity','count_noise_sensitivity')
)
SELECT language,
  max(CASE WHEN metric_name = 'total_rows_lang' AND unit = metric_unit THEN v END) AS total_rows_lang,
  max(CASE WHEN metric_name = 'unique_strategies_lang' AND unit = metric_unit THEN v END) AS unique_strategies_lang,
  avg(CASE WHEN metric_name = 'avg_answer_relevancy' AND unit = metric_unit THEN v END) AS avg_answer_relevancy,
  sum(CASE WHEN metric_name = 'count_answer_relevancy' AND unit = metric_unit THEN v END) AS count_answer_relevancy,
  avg(CASE WHEN metric_name = 'avg_context_precision' AND unit = metric_unit THEN v END) AS avg_context_precision,
  sum(CASE WHEN metric_name = 'count_context_precision' AND unit = metric_unit THEN v END) AS count_context_precision,
  avg(CASE WHEN metric_name = 'avg_context_recall' AND unit = metric_unit THEN v END) AS avg_context_recall,
  sum(CASE WHEN metric_name = 'count_context_recall' AND unit = metric_unit THEN v END) AS count_context_recall,
  avg(CASE WHEN metric_name = 'avg_faithfulness' AND unit = metric_unit THEN v END) AS avg_faithfulness,
  sum(CASE WHEN metric_name = 'count_faithfulness' AND unit = metric_unit THEN v END) AS count_faithfulness,
  avg(CASE WHEN metric_name = 'avg_noise_sensitivity' AND unit = metric_unit THEN v END) AS avg_noise_sensitivity,
  sum(CASE WHEN metric_name = 'count_noise_sensitivity' AND unit = metric_unit THEN v END) AS count_noise_sensitivity
FROM j GROUP BY language
"""


def pivot_by_unit(spark: SparkSession, base: str) -> DataFrame:
    """The per-language summary rebuilt from the stored measures."""
    return pivot_summary(read_table(spark, base, MEASURE), read_table(spark, base, METRIC), read_table(spark, base, ELEMENT))


PIVOT_METRICS = SCORES

PIVOT_MAX_SQL = """
WITH j AS (
  SELECT replace(e.name, 'Lang=', '') AS language, mc.name AS metric_name,
         CASE WHEN regexp_matches(regexp_replace(m.value, '^\\s+|\\s+$', '', 'g'),
                                  '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN CAST(regexp_replace(m.value, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS v
  FROM measure_rows m
  JOIN metric_catalog mc ON m.metric_id = mc.metric_id
  JOIN element_rows e ON m.measurand_id = e.element_id
  WHERE e.name LIKE 'Lang=%'
    AND mc.name IN ('answer_relevancy','context_precision','context_recall','faithfulness','noise_sensitivity')
)
SELECT language,
  max(CASE WHEN metric_name = 'answer_relevancy' THEN v END) AS answer_relevancy,
  max(CASE WHEN metric_name = 'context_precision' THEN v END) AS context_precision,
  max(CASE WHEN metric_name = 'context_recall' THEN v END) AS context_recall,
  max(CASE WHEN metric_name = 'faithfulness' THEN v END) AS faithfulness,
  max(CASE WHEN metric_name = 'noise_sensitivity' THEN v END) AS noise_sensitivity
FROM j GROUP BY language
"""


def pivot_max_report(measures: DataFrame, metrics: DataFrame, elements: DataFrame,
                     names: list[str] = PIVOT_METRICS) -> DataFrame:
    """One row per language with the largest numeric value of each listed metric."""
    joined = _language_measures(measures, metrics, elements).where(F.col("metric_name").isin(names))
    columns = {n: (F.max, F.col("metric_name") == n) for n in names}
    return conditional_aggregate(joined, ["language"], decimal_or_null("value"), columns)


def pivot_max(spark: SparkSession, base: str) -> DataFrame:
    """Largest value per language of each retrieval metric."""
    return pivot_max_report(read_table(spark, base, MEASURE), read_table(spark, base, METRIC), read_table(spark, base, ELEMENT))


def compare_summaries(expected: DataFrame, actual: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Every (language, column) cell where the two summaries differ: beyond ``rel_tol`` relative,
    or NULL on one side only. A language missing on one side shows all its cells."""
    e = melt(expected, ["language"], SUMMARY_COLUMNS, "column_name", "expected", cast="double")
    a = melt(actual, ["language"], SUMMARY_COLUMNS, "column_name", "actual", cast="double")
    j = e.join(a, ["language", "column_name"], "full")
    x, y = F.col("expected"), F.col("actual")
    differs = (x.isNull() != y.isNull()) | (
        x.isNotNull() & y.isNotNull() & (F.abs(x - y) > F.lit(rel_tol) * F.greatest(F.abs(x), F.abs(y))))
    return j.where(differs).select("language", "column_name", "expected", "actual")


def round_trip(wh: Warehouse, summary: DataFrame) -> DataFrame:
    """Import ``summary``, pivot the imported measures back, and return the differing cells."""
    summary = summary.checkpoint()
    result = import_summary(wh, summary)
    imported = wh.read(MEASURE).join(result.measure_ids, "measure_id", "left_semi")
    rebuilt = pivot_summary(imported, wh.read(METRIC), wh.read(ELEMENT))
    return compare_summaries(summary, rebuilt)


# A faithful import pivots back to the summary exactly, so no cell differs.
CHECK_ROUND_TRIP_SQL = """
SELECT CAST(NULL AS VARCHAR) AS language, CAST(NULL AS VARCHAR) AS column_name,
       CAST(NULL AS DOUBLE) AS expected, CAST(NULL AS DOUBLE) AS actual
FROM rag_results WHERE false
"""


def check_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Cells where the measures imported from the language summary do not pivot back to it."""
    wh = job_warehouse(spark, base, "check_round_trip")
    return round_trip(wh, summarize_languages(read_table(spark, base, "rag_results")))


# ---------------------------------------------------------------------------
# ingest_rag_results, append_conformed, append_measures
# ---------------------------------------------------------------------------

RAG_TYPED_COLUMNS = ["run_id", "language", "question_index", "paraphrase_number", "strategy", "translate_context",
                     "question", "answer"] + SCORES


def validate_rag_results(rag: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split results into accepted rows (typed and normalised) and quarantined rows (no language).

    Accepted rows: language trimmed and upper-cased, strategy trimmed and lower-cased,
    ``translate_context`` as a boolean (``True``/``true``, ``False``/``false``, else NULL),
    scores NULL when NaN or outside [0, 1].
    """
    has_lang = F.coalesce(strip_ws("language") != "", F.lit(False))
    accepted = rag.where(has_lang).select(
        *[F.col(c) for c in rag.columns if c not in {"language", "strategy", "translate_context", *SCORES}],
        normal_language().alias("language"),
        F.lower(strip_ws("strategy")).alias("strategy"),
        F.when(F.col("translate_context").isin("True", "true"), F.lit(True))
         .when(F.col("translate_context").isin("False", "false"), F.lit(False)).alias("translate_context"),
        *[unit_interval_or_null(s).alias(s) for s in SCORES],
    )
    quarantined = rag.where(~has_lang)
    return accepted.select(*[c for c in rag.columns]), quarantined


INGEST_RAG_RESULTS_SQL = """
SELECT run_id, upper(regexp_replace(language, '^\\s+|\\s+$', '', 'g')) AS language, question_index, paraphrase_number,
       lower(regexp_replace(strategy, '^\\s+|\\s+$', '', 'g')) AS strategy,
       CASE WHEN translate_context IN ('True', 'true') THEN true WHEN translate_context IN ('False', 'false') THEN false END
         AS translate_context,
       question, answer,
""" + ",\n".join(f"       CASE WHEN NOT isnan({s}) AND {s} BETWEEN 0 AND 1 THEN {s} END AS {s}" for s in SCORES) + """
FROM rag_results WHERE language IS NOT NULL AND regexp_replace(language, '^\\s+|\\s+$', '', 'g') <> ''
"""


def ingest_rag_results(spark: SparkSession, base: str) -> DataFrame:
    """Ingest per-question results into a typed table, quarantining rows without a language."""
    wh = job_warehouse(spark, base, "ingest_rag_results")
    accepted, quarantined = validate_rag_results(read_table(spark, base, "rag_results"))
    write_report(wh, "rag_quarantine", quarantined)
    table = wh.overwrite("rag_results_typed", accepted)
    return table.select(*RAG_TYPED_COLUMNS)


QA_TARGET = [("run_id", "string"), ("language", "string"), ("question_index", "bigint"), ("strategy", "string"),
             ("faithfulness", "double"), ("answer_relevancy", "double"), ("note", "string")]


APPEND_CONFORMED_SQL = """
SELECT run_id, language, question_index, strategy, faithfulness, answer_relevancy, CAST(NULL AS VARCHAR) AS note
FROM rag_results
"""


def append_conformed(spark: SparkSession, base: str) -> DataFrame:
    """Append results to a narrower table: shared fields only, target-only fields NULL."""
    wh = job_warehouse(spark, base, "append_conformed")
    batch = conform_to(read_table(spark, base, "rag_results"), QA_TARGET)
    wh.schemas["qa_scores"] = batch.schema
    wh.append("qa_scores", batch)
    return wh.read("qa_scores")


def score_measures(rag: DataFrame) -> DataFrame:
    """One measure-shaped row per result and score that is neither NULL nor NaN: the value as
    text (Java's shortest round-tripping form), empty unit and error, uncertainty 0.0."""
    long = melt(rag, ["run_id", "question_index", "paraphrase_number", "language"], SCORES, "metric_name", "score")
    return (long.where(F.col("score").isNotNull() & ~F.isnan("score"))
            .select("run_id", "question_index", "paraphrase_number", "language", "metric_name",
                    F.col("score").cast("string").alias("value"), F.lit("").alias("unit"), F.lit("").alias("error"),
                    F.lit(0.0).alias("uncertainty")))


def append_measures(spark: SparkSession, base: str) -> DataFrame:
    """Shape per-question scores as measures and append them with new measure ids."""
    wh = job_warehouse(spark, base, "append_measures")
    rows = score_measures(read_table(spark, base, "rag_results")).checkpoint()
    metric_ids = (wh.read(METRIC).where(F.col("family") == "rag_raw")
                  .groupBy(F.col("name").alias("metric_name")).agg(F.min("metric_id").alias("metric_id")))
    with_ids = rows.join(metric_ids, "metric_name", "left")
    numbered = assign_ids_above(with_ids, wh.read(MEASURE), "measure_id", None)
    wh.append(MEASURE, numbered.select("measure_id", "metric_id", F.lit(None).cast("bigint").alias("observation_id"),
                                       F.lit(None).cast("bigint").alias("measurand_id"), "value", "unit", "error",
                                       "uncertainty"))
    return rows


# ---------------------------------------------------------------------------
# rag_strategy_comparison
# ---------------------------------------------------------------------------

RAG_STRATEGY_COMPARISON_SQL = """
WITH g AS (
  SELECT upper(regexp_replace(language, '^\\s+|\\s+$', '', 'g')) AS language,
         lower(regexp_replace(strategy, '^\\s+|\\s+$', '', 'g')) AS strategy,
         count(*) AS questions,
         avg(CASE WHEN NOT isnan(faithfulness) THEN faithfulness END) AS mean_faithfulness,
         avg(CASE WHEN NOT isnan(answer_relevancy) THEN answer_relevancy END) AS mean_answer_relevancy
  FROM rag_results WHERE language IS NOT NULL GROUP BY 1, 2)
SELECT *, dense_rank() OVER (PARTITION BY language ORDER BY mean_faithfulness DESC NULLS LAST) AS rank FROM g
"""


def compare_strategies(rag: DataFrame) -> DataFrame:
    """Per language and strategy: questions, mean faithfulness and answer relevancy, and a dense
    rank by mean faithfulness within the language (NULL means last)."""
    from pyspark.sql import Window

    grouped = (rag.where(F.col("language").isNotNull())
               .groupBy(normal_language().alias("language"), F.lower(strip_ws("strategy")).alias("strategy"))
               .agg(F.count(F.lit(1)).alias("questions"),
                    F.avg(nan_to_null("faithfulness")).alias("mean_faithfulness"),
                    F.avg(nan_to_null("answer_relevancy")).alias("mean_answer_relevancy")))
    w = Window.partitionBy("language").orderBy(F.col("mean_faithfulness").desc_nulls_last())
    return grouped.withColumn("rank", F.dense_rank().over(w).cast("bigint"))


def rag_strategy_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Retrieval strategies compared per language."""
    return compare_strategies(read_table(spark, base, "rag_results"))


# ---------------------------------------------------------------------------
# ensure_subtype, import_slice_means
# ---------------------------------------------------------------------------

ENSURE_SUBTYPE_SQL = """
WITH l AS (SELECT DISTINCT lower(regexp_replace(language, '^\\s+|\\s+$', '', 'g')) AS language FROM rag_results
           WHERE language IS NOT NULL),
p AS (SELECT name, min(element_id) AS id FROM element_rows WHERE lower(type_spec) = 'dataset' GROUP BY name),
j AS (SELECT l.language, p.id FROM l LEFT JOIN p ON p.name = 'Lang=' || l.language)
SELECT language,
       CASE WHEN id IS NULL THEN (SELECT max(element_id) FROM element_rows)
                                 + row_number() OVER (PARTITION BY id IS NULL ORDER BY language) ELSE id END AS dataset_id,
       id IS NULL AS parent_created, true AS child_created
FROM j
"""


def ensure_subtype(spark: SparkSession, base: str) -> DataFrame:
    """A dataset element and dataset row (one shared id) per retrieval QA language."""
    wh = job_warehouse(spark, base, "ensure_subtype")
    langs = read_table(spark, base, "rag_results").select(F.lower(strip_ws("language")).alias("language"))
    return ensure_datasets(wh, langs, project_id=1).drop("dataset_name")


SLICE_IGNORED = {"language", "split", "subset", "run_id"}


def numeric_columns(df: DataFrame, ignore: set[str] = SLICE_IGNORED) -> list[str]:
    """Numeric columns of ``df`` outside ``ignore``, in schema order."""
    from pyspark.sql.types import NumericType

    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in ignore]


def slice_means(df: DataFrame, slice_col: str) -> DataFrame:
    """Mean of every numeric column per slice (exact slice text, NULL slices left out) over
    values neither NULL nor NaN, as ``slice, metric_name, value``."""
    cols = numeric_columns(df)
    wide = (df.where(F.col(slice_col).isNotNull()).groupBy(F.col(slice_col).alias("slice"))
            .agg(*[F.avg(nan_to_null(F.col(c).cast("double"))).alias(c) for c in cols]))
    return melt(wide, ["slice"], cols, "metric_name", "value", cast="double")


def import_slices(wh: Warehouse, means: DataFrame, project: str = "retrieval-qa", when: str | None = None) -> DataFrame:
    """Register each averaged column as a direct metric (description = its name) and each slice as
    a dataset element named by the slice, then append one measure per slice and column.

    Metrics and elements that already exist are refreshed (their description rewritten), so a
    rerun creates nothing twice and leaves them as a first run would."""
    when = when or utc_now_text()
    means = means.checkpoint()
    project_id = ensure_parent(wh, "project", {"name": project}, {"status": "Created"})
    names = means.select("metric_name", F.col("metric_name").alias("unit")).distinct()
    metric_map = ensure_metrics(wh, names, "rag_slice", None)
    elements = wh.read(ELEMENT)
    key = F.when(F.lower("type_spec") == "dataset", F.col("name"))
    slices = means.select(F.col("slice").alias("name")).distinct()
    element_map = get_or_create(slices, "name", elements, key, "element_id")
    wh.append(ELEMENT, element_map.where("created").select(
        "element_id", "name", F.concat(F.lit("slice "), F.col("name")).alias("description"),
        F.lit("dataset").alias("type_spec"), F.lit(project_id).cast("bigint").alias("project_id")))
    refreshed_metrics = metric_map.select("metric_id", F.col("metric_name").alias("_description"))
    wh.overwrite(METRIC, update_by_key(wh.read(METRIC), refreshed_metrics, "metric_id", {"description": "_description"}))
    refreshed_elements = element_map.select("element_id", F.concat(F.lit("slice "), F.col("name")).alias("_description"))
    wh.overwrite(ELEMENT, update_by_key(wh.read(ELEMENT), refreshed_elements, "element_id", {"description": "_description"}))
    wh.append("dataset", element_map.select(F.col("element_id").alias("id"))
              .join(wh.read("dataset").select("id"), "id", "left_anti")
              .select("id", F.lit("rag").alias("source"), F.lit("1").alias("version")))
    rows = (means.join(metric_map, "metric_name")
            .join(element_map.select(F.col("name").alias("slice"), F.col("element_id").alias("measurand_id")), "slice")
            .select("metric_id", F.lit(None).cast("bigint").alias("observation_id"), "measurand_id",
                    F.col("value").cast("string").alias("value"), F.lit("mean").alias("unit"),
                    F.lit("").alias("error"), F.lit(0.0).alias("uncertainty")))
    append_measure_rows(wh, rows)
    return means


IMPORT_SLICE_MEANS_SQL = """
SELECT slice, metric_name, value FROM (
  SELECT language AS slice,
         avg(CAST(question_index AS DOUBLE)) AS question_index, avg(CAST(paraphrase_number AS DOUBLE)) AS paraphrase_number,
""" + ",\n".join(f"         avg(CASE WHEN NOT isnan({s}) THEN {s} END) AS {s}" for s in SCORES) + """
  FROM rag_results WHERE language IS NOT NULL GROUP BY language)
UNPIVOT INCLUDE NULLS (value FOR metric_name IN (question_index, paraphrase_number, """ + ", ".join(SCORES) + """))
"""


def import_slice_means(spark: SparkSession, base: str) -> DataFrame:
    """Average numeric result columns per language slice and load them as metrics and measures."""
    wh = job_warehouse(spark, base, "import_slice_means")
    return import_slices(wh, slice_means(read_table(spark, base, "rag_results"), "language"))


LANGUAGE_GAP_SQL = """
WITH r AS (SELECT run_id, question_index, upper(regexp_replace(language, '^\\s+|\\s+$', '', 'g')) AS language,
                  answer_relevancy, context_precision, context_recall, faithfulness, noise_sensitivity
           FROM rag_results WHERE regexp_replace(language, '^\\s+|\\s+$', '', 'g') <> ''),
u AS (SELECT * FROM r UNPIVOT INCLUDE NULLS (v FOR score IN (answer_relevancy, context_precision, context_recall, faithfulness, noise_sensitivity))),
q AS (SELECT run_id, question_index, language, score, avg(v) FILTER (WHERE NOT isnan(v)) AS v FROM u GROUP BY ALL),
e AS (SELECT run_id, question_index, score, v AS en FROM q WHERE language = 'EN' AND v IS NOT NULL)
SELECT q.language, q.score, count(en) FILTER (WHERE v IS NOT NULL) AS questions, avg(en) FILTER (WHERE v IS NOT NULL) AS english_mean,
       avg(v) FILTER (WHERE en IS NOT NULL) AS language_mean, avg(v) FILTER (WHERE en IS NOT NULL) - avg(en) FILTER (WHERE v IS NOT NULL) AS gap
FROM q LEFT JOIN e USING (run_id, question_index, score) WHERE q.language <> 'EN' GROUP BY ALL
"""


def language_gap(rag: DataFrame, reference: str = "EN") -> DataFrame:
    """Each other language against the reference language, score by score, over the questions that have the score in
    both: their number, both means of the questions' mean scores, and the difference.

    All scores of a question stay in one row up to the end, so results are grouped and joined once."""
    means = rag.where(normal_language() != "").groupBy("run_id", "question_index", normal_language().alias("language")) \
        .agg(*[F.avg(nan_to_null(s)).alias(s) for s in SCORES])
    english = means.where(F.col("language") == reference).select("run_id", "question_index", *[F.col(s).alias(f"en_{s}") for s in SCORES])
    pairs = means.where(F.col("language") != reference).join(english, ["run_id", "question_index"], "left")

    def summary(s: str):
        both = F.col(s).isNotNull() & F.col(f"en_{s}").isNotNull()
        return F.struct(F.lit(s).alias("score"), F.count_if(both).alias("questions"), F.avg(F.when(both, F.col(f"en_{s}"))).alias("english_mean"),
                        F.avg(F.when(both, F.col(s))).alias("language_mean"))

    rows = pairs.groupBy("language").agg(F.array(*[summary(s) for s in SCORES]).alias("rows")).select("language", F.inline("rows"))
    return rows.withColumn("gap", F.col("language_mean") - F.col("english_mean"))


def rag_language_gap(spark: SparkSession, base: str) -> DataFrame:
    """How much retrieval QA quality drops against English when the same questions are asked in another language."""
    return language_gap(read_table(spark, base, "rag_results"))
