"""Publish measures for analysis: typed values with the names behind their ids, everything else in quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorehouse.functions.numbers import DECIMAL_PATTERN, decimal_or_null
from scorehouse.functions.text import strip_ws
from scorehouse.functions.times import observed_at
from scorehouse.plans.common import job_warehouse, write_report
from scorehouse.schema import ELEMENT, MEASURE, METRIC, OBSERVATION, TOOL
from scorehouse.sources.warehouse import Warehouse

SAME = ["observation_id", "metric_id", "measurand_id"]


def judged_measures(wh: Warehouse) -> DataFrame:
    """All measures with the names behind their ids and ``reason``: why a measure can't be published, or null.

    Only the newest measure of an observation, metric and measurand counts. It is found by an aggregation that combines
    before the shuffle and is joined back by ``measure_id``, so no task holds all measures of a common key.
    """
    measures = wh.read(MEASURE)
    newest = measures.groupBy(*SAME).agg(F.max("measure_id").alias("measure_id")).select("measure_id", F.lit(True).alias("newest"))
    metrics = wh.read(METRIC).select("metric_id", F.lower(strip_ws("name")).alias("metric_name"), F.col("description").alias("unit"), F.lit(True).alias("has_metric"))
    elements = wh.read(ELEMENT).select("element_id", strip_ws("name").alias("name"))
    tools = wh.read(TOOL).select("tool_id", strip_ws("name").alias("tool_name"))
    observations = (wh.read(OBSERVATION).select("obs_id", "tool_id", "dataset_2_id", observed_at("when_observed").alias("observed_at"))
                    .join(tools, "tool_id", "left")
                    .join(elements.toDF("dataset_2_id", "dataset_name"), "dataset_2_id", "left")
                    .select(F.col("obs_id").alias("observation_id"), "tool_name", "dataset_name", "observed_at", F.lit(True).alias("has_observation")))
    number = decimal_or_null("value")
    reason = (F.when(F.col("newest").isNull(), "superseded").when(F.col("has_metric").isNull(), "unknown metric")
              .when(F.col("has_observation").isNull(), "unknown observation").when(F.col("number").isNull(), "not a number"))
    return (measures.withColumnRenamed("unit", "unit_text").join(newest, "measure_id", "left").join(metrics, "metric_id", "left")
            .join(observations, "observation_id", "left").join(elements.toDF("measurand_id", "measurand_name"), "measurand_id", "left")
            .withColumn("number", number).withColumn("reason", reason))


def publish(wh: Warehouse) -> DataFrame:
    """Write ``published_measures`` and, as a report, all other measures with the reason; returns the published ones."""
    judged = wh.overwrite("judged_measures", judged_measures(wh))
    stored = [F.col("unit_text").alias("unit") if c == "unit" else F.col(c) for c in wh.read(MEASURE).columns]
    write_report(wh, "quarantined_measures", judged.where("reason is not null").select(*stored, "reason"))
    return wh.overwrite("published_measures", judged.where("reason is null").select(
        "measure_id", "metric_name", F.col("number").alias("value"), "unit", "tool_name", "dataset_name", "measurand_name", "observed_at"))


PUBLISHED_MEASURES_SQL = f"""
WITH m AS (SELECT *, regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS t FROM measure_rows
           QUALIFY row_number() OVER (PARTITION BY observation_id, metric_id, measurand_id ORDER BY measure_id DESC) = 1),
e AS (SELECT element_id, regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name FROM element_rows)
SELECT m.measure_id, lower(regexp_replace(c.name, '^\\s+|\\s+$', '', 'g')) AS metric_name, TRY_CAST(t AS DOUBLE) AS value, c.description AS unit,
       regexp_replace(k.name, '^\\s+|\\s+$', '', 'g') AS tool_name, d.name AS dataset_name, e.name AS measurand_name,
       CASE WHEN regexp_matches(w, '^\\d{{4}}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\d(Z|\\+0000)$|^\\d{{4}}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d$')
            THEN try_strptime(replace(w[1:19], 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS observed_at
FROM m JOIN metric_catalog c USING (metric_id) JOIN (SELECT *, when_observed AS w FROM observation_rows) o ON o.obs_id = m.observation_id
LEFT JOIN tool_rows k USING (tool_id) LEFT JOIN e d ON d.element_id = o.dataset_2_id LEFT JOIN e ON e.element_id = m.measurand_id
WHERE regexp_matches(t, '{DECIMAL_PATTERN}')
"""


def publish_measures(spark: SparkSession, base: str) -> DataFrame:
    """Every usable measure as a typed row with metric, tool, dataset, measurand and time."""
    return publish(job_warehouse(spark, base, "publish_measures"))
