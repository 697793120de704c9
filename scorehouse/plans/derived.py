"""Metrics that are computed from other metrics by a formula.

Formulas are data: a name and an arithmetic expression over metric names, which may be derived metrics themselves.
They are checked before any measure is read, stored with links to their base metrics, and computed for all
observations in one pass.
"""

from __future__ import annotations

import ast
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorehouse.functions.numbers import DECIMAL_PATTERN, decimal_or_null
from scorehouse.operators.keys import get_or_create
from scorehouse.operators.reshape import melt
from scorehouse.plans.common import job_warehouse
from scorehouse.plans.rag import append_measure_rows
from scorehouse.schema import MEASURE, METRIC, OBSERVATION
from scorehouse.sources.warehouse import Warehouse

FORMULAS = {
    "rag_quality": "(context_f1 + faithfulness + answer_relevancy) / 3",
    "context_f1": "2 * context_precision * context_recall / (context_precision + context_recall)",
    "level_drop": "a1_total - c2_total",
}

OPERATIONS = {
    ast.Add: lambda a, b: a + b,
    ast.Sub: lambda a, b: a - b,
    ast.Mult: lambda a, b: a * b,
    ast.Div: F.try_divide,  # null for a division by zero
}


def names_in(formula: str) -> set[str]:
    """The metric names that a formula uses."""
    return {node.id for node in ast.walk(ast.parse(formula, mode="eval")) if isinstance(node, ast.Name)}


def formula_column(formula: str, values: dict[str, Column]) -> Column:
    """The value of a formula; null if a value is missing or a divisor is zero."""
    def column(node: ast.expr) -> Column:
        if isinstance(node, ast.BinOp) and type(node.op) in OPERATIONS:
            return OPERATIONS[type(node.op)](column(node.left), column(node.right))
        if isinstance(node, ast.UnaryOp) and isinstance(node.op, ast.USub):
            return -column(node.operand)
        if isinstance(node, ast.Name):
            return values[node.id]
        if isinstance(node, ast.Constant) and type(node.value) in (int, float):
            return F.lit(float(node.value))
        raise ValueError(f"not allowed in a formula: {ast.unparse(node)}")

    return column(ast.parse(formula, mode="eval").body)


def base_metrics(formulas: dict[str, str], catalog: DataFrame) -> tuple[list[str], dict[str, int]]:
    """(the derived metrics, each after those it builds on; the id of every other metric that is used).

    Raises ``ValueError`` for unknown names and for formulas that build on themselves.
    """
    uses = {name: names_in(formula) for name, formula in formulas.items()}
    for name, formula in formulas.items():
        formula_column(formula, {used: F.lit(1.0) for used in uses[name]})
    try:
        order = [name for name in TopologicalSorter(uses).static_order() if name in formulas]
    except CycleError as error:
        raise ValueError(f"formulas build on themselves: {' -> '.join(error.args[1])}") from error
    used = sorted(set().union(*uses.values()) - set(formulas))
    found = catalog.where(F.col("name").isin(used)).groupBy("name").agg(F.min("metric_id").alias("metric_id")).collect()
    ids = {row["name"]: row["metric_id"] for row in found}
    if missing := [name for name in used if name not in ids]:
        raise ValueError(f"formulas use unknown metrics: {', '.join(missing)}")
    return order, ids


def derive(measures: DataFrame, observations: DataFrame, formulas: dict[str, str], order: list[str], ids: dict[str, int]) -> DataFrame:
    """``obs_id``, ``metric_name`` and ``value`` of every derived metric that has all its values in an observation.

    The newest measure of each base metric counts. All of them are found in one aggregation, which combines before the
    shuffle, so an observation with very many measures is no heavier than others.
    """
    newest = [F.max(F.when(F.col("metric_id") == i, F.struct("measure_id", "value")))["value"].alias(name) for name, i in ids.items()]
    wide = measures.where(F.col("metric_id").isin(list(ids.values()))).groupBy(F.col("observation_id").alias("obs_id")).agg(*newest)
    wide = wide.select("obs_id", *[decimal_or_null(name).alias(name) for name in ids])
    for name in order:
        wide = wide.withColumn(name, formula_column(formulas[name], {c: F.col(c) for c in wide.columns}))
    known = wide.join(observations.select("obs_id"), "obs_id", "left_semi")
    return melt(known, ["obs_id"], order).where("value is not null")


def store_formulas(wh: Warehouse, formulas: dict[str, str], ids: dict[str, int]) -> DataFrame:
    """Store derived metrics, their expressions and the links to their base metrics in one commit; returns
    ``metric_name`` and ``metric_id``. Metrics stored before keep their ids and take the new expression."""
    spark = wh.spark
    named = spark.createDataFrame(list(formulas.items()), "metric_name string, expression string")
    derived_name = F.when(F.lower("type_spec") == "derived", F.col("name"))
    mapping = get_or_create(named, "metric_name", wh.read(METRIC), derived_name, "metric_id").checkpoint()
    rows = mapping.select("metric_name", "metric_id", "created").join(named, "metric_name")
    created = rows.where("created").select("metric_id", F.col("metric_name").alias("name"), F.col("expression").alias("description"),
                                           F.lit("derived").alias("type_spec"), F.lit("derived").alias("family"))
    uses = [(name, used, ids.get(used)) for name, formula in formulas.items() for used in sorted(names_in(formula))]
    links = spark.createDataFrame(uses, "metric_name string, used string, base_id long").join(mapping.select("metric_name", F.col("metric_id").alias("derived_by")), "metric_name")
    inner = mapping.select(F.col("metric_name").alias("used"), F.col("metric_id").alias("inner_id"))
    links = links.join(inner, "used", "left").select(F.coalesce("base_id", "inner_id").alias("base_metric"), "derived_by")
    ours = mapping.select(F.col("metric_id").alias("id"))
    wh.commit(
        rewrites={"derived": wh.read("derived").join(ours, "id", "left_anti").unionByName(rows.select(F.col("metric_id").alias("id"), "expression")),
                  "derived_metric": wh.read("derived_metric").join(ours, F.col("derived_by") == F.col("id"), "left_anti").unionByName(links)},
        appends={METRIC: created})
    return mapping.select("metric_name", "metric_id")


def load_derived(wh: Warehouse, formulas: dict[str, str]) -> DataFrame:
    """Compute all derived metrics and append those measures that are new or differ from the last one stored."""
    order, ids = base_metrics(formulas, wh.read(METRIC))
    metrics = store_formulas(wh, formulas, ids)
    values = wh.overwrite("derived_values", derive(wh.read(MEASURE), wh.read(OBSERVATION), formulas, order, ids))
    rows = values.join(F.broadcast(metrics), "metric_name").select(
        F.col("obs_id").alias("observation_id"), "metric_id", F.col("value").cast("string").alias("value"), F.lit("derived").alias("unit"),
        F.lit("").alias("error"), F.lit(0.0).alias("uncertainty"))
    held = wh.read(MEASURE).join(F.broadcast(metrics.select("metric_id")), "metric_id", "left_semi")
    held = held.groupBy("observation_id", "metric_id").agg(F.max_by("value", "measure_id").alias("value"))
    append_measure_rows(wh, rows.join(held, ["observation_id", "metric_id", "value"], "left_anti"))
    return values


DERIVED_METRICS_SQL = f"""
WITH ids AS (SELECT name, min(metric_id) AS metric_id FROM metric_catalog GROUP BY name),
t AS (SELECT observation_id AS obs_id, name, regexp_replace(arg_max(value, measure_id), '^\\s+|\\s+$', '', 'g') AS t
      FROM measure_rows JOIN ids USING (metric_id) WHERE observation_id IN (SELECT obs_id FROM observation_rows) GROUP BY 1, 2),
w AS (SELECT obs_id, max(v) FILTER (name = 'context_precision') AS p, max(v) FILTER (name = 'context_recall') AS r,
             max(v) FILTER (name = 'faithfulness') AS f, max(v) FILTER (name = 'answer_relevancy') AS a,
             max(v) FILTER (name = 'a1_total') AS a1, max(v) FILTER (name = 'c2_total') AS c2
      FROM (SELECT *, CASE WHEN regexp_matches(t, '{DECIMAL_PATTERN}') THEN TRY_CAST(t AS DOUBLE) END AS v FROM t) GROUP BY obs_id),
d AS (SELECT *, 2 * p * r / nullif(p + r, 0) AS f1 FROM w)
SELECT obs_id, 'context_f1' AS metric_name, f1 AS value FROM d WHERE f1 IS NOT NULL
UNION ALL SELECT obs_id, 'rag_quality', (f1 + f + a) / 3 FROM d WHERE f1 + f + a IS NOT NULL
UNION ALL SELECT obs_id, 'level_drop', a1 - c2 FROM d WHERE a1 - c2 IS NOT NULL
"""


def compute_derived_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Answer quality, context F1 and the drop between exam levels for every observation that has their base metrics."""
    return load_derived(job_warehouse(spark, base, "compute_derived_metrics"), FORMULAS)
