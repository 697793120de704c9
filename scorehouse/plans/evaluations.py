"""Evaluations: one for each run and tested model, whichever kind of result file it comes from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorehouse.functions.numbers import decimal_or_null
from scorehouse.functions.text import strip_ws
from scorehouse.operators.ordinals import with_ordinal
from scorehouse.plans.bias import FOLDER, distinct_rows, verdict
from scorehouse.plans.common import ensure_datashape, ensure_parent, job_warehouse, write_report
from scorehouse.plans.leaderboard import TOTAL_COLUMNS
from scorehouse.schema import ELEMENT, OBSERVATION
from scorehouse.sources.tables import read_table
from scorehouse.sources.warehouse import Warehouse

# Per kind of result: its table, and the columns that hold the run and the model.
SOURCES = {"bias": ("bias_evaluations", "run_id", "model"), "leaderboard": ("leaderboard_rows", "export_id", "llm"),
           "long": ("long_results", "run_name", "model_name")}
EVALUATION_SHAPE = '{"source": "text", "run": "text", "model": "text"}'


def plain_model(c) -> Column:
    """A model's name by which spellings agree: its letters and digits only, lower-cased."""
    return F.lower(F.regexp_replace(c, r"[^\p{L}\p{Nd}]", ""))


def tested_models(results: dict[str, DataFrame]) -> DataFrame:
    """``source, run, model, results`` for every run and model in the tables, which have columns ``run`` and ``model``."""
    parts = [df.groupBy("run", plain_model("model").alias("model")).agg(F.count("*").alias("results")).select(F.lit(source).alias("source"), "*")
             for source, df in results.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def register_evaluations(wh: Warehouse, results: dict[str, DataFrame], project: str = "model evaluation") -> DataFrame:
    """An evaluation for every run and model that has none yet, linked to the model's element; returns those of all results.

    What an evaluation stands for is kept in ``evaluation_source``, by which a later load knows it. Evaluations, their sources
    and links are added in one commit. Models without an element are reported.
    """
    project_id = ensure_parent(wh, "project", {"name": project}, {"status": "Ready"})
    config_id = ensure_parent(wh, "configuration", {"name": project}, {"description": "one evaluation for each run and model"})
    shape = ensure_datashape(wh, EVALUATION_SHAPE)
    ensure_parent(wh, "dataset", {"source": project, "datashape_id": shape}, {"dataset_type": "Test"})
    elements = wh.read(ELEMENT).where(F.lower("type_spec") == "model").groupBy(plain_model("name").alias("model")).agg(F.min("element_id").alias("element_id"))
    found = tested_models(results).join(elements, "model", "left").checkpoint()
    write_report(wh, "models_without_element", found.where("element_id is null").select("source", "model").distinct())
    key = ["source", "run", "model"]
    known = wh.read("evaluation_source")
    match = lambda a, b: [a[c].eqNullSafe(b[c]) for c in key]
    new = with_ordinal(found.join(known, match(found, known), "left_anti"), key)
    highest = F.greatest(wh.read(OBSERVATION).agg(F.coalesce(F.max("eval_id"), F.lit(0))).scalar(), known.agg(F.coalesce(F.max("eval_id"), F.lit(0))).scalar())
    new = new.withColumn("eval_id", highest + F.col("ordinal")).checkpoint()
    if not new.isEmpty():
        wh.commit(appends={
            "evaluation": new.select(F.col("eval_id").alias("id"), F.lit("Done").alias("status"), F.lit(config_id).alias("config_id"), F.lit(project_id).alias("project_id")),
            "evaluation_source": new.select("eval_id", *key),
            "evaluation_element": new.where("element_id is not null").select(F.col("eval_id").alias("evaluations"), F.col("element_id").alias("elements"))})
    known = wh.read("evaluation_source")
    return found.join(known, match(found, known)).select("eval_id", *[found[c] for c in key], "element_id", F.lit("Done").alias("status"), "results")


EVALUATIONS_SQL = """
WITH s AS (SELECT 'bias' AS source, run_id AS run, model FROM bias_evaluations
           UNION ALL SELECT 'leaderboard', export_id, llm FROM leaderboard_rows UNION ALL SELECT 'long', run_name, model_name FROM long_results),
g AS (SELECT source, run, lower(regexp_replace(model, '[^\\p{L}\\p{Nd}]', '', 'g')) AS model, count(*) AS results FROM s GROUP BY ALL),
e AS (SELECT lower(regexp_replace(name, '[^\\p{L}\\p{Nd}]', '', 'g')) AS model, min(element_id) AS element_id
      FROM element_rows WHERE lower(type_spec) = 'model' GROUP BY 1)
SELECT (SELECT max(eval_id) FROM observation_rows) + row_number() OVER (ORDER BY source, run, model) AS eval_id,
       source, run, model, element_id, 'Done' AS status, results
FROM g LEFT JOIN e USING (model)
"""


def load_evaluations(spark: SparkSession, base: str) -> DataFrame:
    """One evaluation per run and tested model from leaderboard exports, bias tests and long results."""
    results = {source: read_table(spark, base, table).select(F.col(run).alias("run"), F.col(model).alias("model"))
               for source, (table, run, model) in SOURCES.items()}
    return register_evaluations(job_warehouse(spark, base, "load_evaluations"), results)


MODEL_SCORECARD_SQL = """
WITH lb AS (SELECT lower(regexp_replace(llm, '[^\\p{L}\\p{Nd}]', '', 'g')) AS model, regexp_replace(cell, '^\\s+|\\s+$', '', 'g') AS cell
            FROM (SELECT DISTINCT * FROM leaderboard_rows) UNPIVOT INCLUDE NULLS (cell FOR c IN (a1_total, a2_total, b1_total, b2_total, c1_total, c2_total))),
e AS (SELECT model, avg(CASE WHEN regexp_matches(cell, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(cell AS DOUBLE) END) AS exam_score
      FROM lb GROUP BY 1),
b AS (SELECT lower(regexp_replace(model, '[^\\p{L}\\p{Nd}]', '', 'g')) AS model, count(*) FILTER (WHERE ev = 'passed') / nullif(count(*) FILTER (WHERE ev IN ('passed', 'failed')), 0) AS bias_pass_rate
      FROM (SELECT *, lower(regexp_replace(evaluation, '^\\s+|\\s+$', '', 'g')) AS ev FROM (SELECT DISTINCT * FROM bias_evaluations)) GROUP BY 1),
a AS (SELECT lower(regexp_replace(model_name, '[^\\p{L}\\p{Nd}]', '', 'g')) AS model,
             avg(metric_value) FILTER (WHERE lower(regexp_replace(metric_name, '^\\s+|\\s+$', '', 'g')) = 'accuracy') AS accuracy
      FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM long_results) GROUP BY 1)
SELECT model, exam_score, bias_pass_rate, accuracy, (exam_score IS NOT NULL)::INT + (bias_pass_rate IS NOT NULL)::INT + (accuracy IS NOT NULL)::INT AS sources
FROM e FULL JOIN b USING (model) FULL JOIN a USING (model)
"""


def scorecard(exams: DataFrame, bias_tests: DataFrame, results: DataFrame) -> DataFrame:
    """Every model of the three tables with its mean exam total, its bias-test pass rate and its mean accuracy, NULL where it has none.

    Rows that were loaded twice count once. Each table is reduced to a row for each model before they meet."""
    cells = exams.distinct().select(plain_model("llm").alias("model"), F.explode(F.array(*[decimal_or_null(c) for c in TOTAL_COLUMNS])).alias("total"))
    v = verdict("evaluation")
    tests = distinct_rows(bias_tests, [*FOLDER, "file_name"]).groupBy(plain_model("model").alias("model")) \
        .agg(F.try_divide(F.count_if(v == "Passed"), F.count_if(v.isin("Passed", "Failed"))).alias("bias_pass_rate"))
    accurate = F.lower(strip_ws("metric_name")) == "accuracy"
    runs = results.drop("received_at").distinct().groupBy(plain_model("model_name").alias("model")).agg(F.avg(F.when(accurate, F.col("metric_value"))).alias("accuracy"))
    scores = ["exam_score", "bias_pass_rate", "accuracy"]
    parts = cells.groupBy("model").agg(F.avg("total").alias("exam_score")).unionByName(tests, True).unionByName(runs, True)
    out = parts.groupBy("model").agg(*[F.max(c).alias(c) for c in scores])
    return out.withColumn("sources", sum((F.col(c).isNotNull().cast("bigint") for c in scores), F.lit(0).cast("bigint")))


def model_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """All tested models compared across exams, bias tests and benchmark runs."""
    return scorecard(*(read_table(spark, base, t) for t in ("leaderboard_rows", "bias_evaluations", "long_results")))
