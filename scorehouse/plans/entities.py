"""Entities that were entered several times, merged into one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorehouse.functions.text import any_null, strip_ws
from scorehouse.plans.common import job_warehouse
from scorehouse.schema import ELEMENT, MEASURE, OBSERVATION, TOOL
from scorehouse.sources.warehouse import Warehouse


def same_text(c: str) -> Column:
    return F.lower(strip_ws(c))


TOOL_KEY = {"name": same_text, "version": same_text}
ELEMENT_KEY = {"type_spec": same_text, "name": same_text, "project_id": F.col}


def duplicate_ids(table: DataFrame, id_col: str, key: dict) -> DataFrame:
    """``old_id`` and ``kept_id`` for every row whose key a row with a lower id has too. A NULL in the key equals nothing."""
    keyed = table.select(F.col(id_col).alias("id"), *[normal(c).alias(c) for c, normal in key.items()]).where(~any_null(key))
    kept = keyed.groupBy(*key).agg(F.min("id").alias("kept_id"), F.max("id").alias("highest")).where("highest > kept_id")
    return keyed.join(kept, list(key)).where("id > kept_id").groupBy(F.col("id").alias("old_id")).agg(F.min("kept_id").alias("kept_id"))


def repoint(df: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """``df`` with the ids in ``column`` that were given up replaced by those kept."""
    found = df.join(merged.select(F.col("old_id").alias("_old"), F.col("kept_id").alias("_kept")), F.col(column) == F.col("_old"), "left")
    return found.withColumn(column, F.coalesce("_kept", column)).drop("_old", "_kept")


def merge_duplicates(wh: Warehouse) -> DataFrame:
    """Keep the tool and the element with the lowest id of each that were entered several times, and point observations
    and measures to them. Returns one row for each id given up: ``table_name, old_id, kept_id, observations, measures``.

    The four tables change in one commit, so a stop leaves no reference to an id that is gone. Nothing is
    written if there are no duplicates.
    """
    tools, elements, observations, measures = (wh.read(t) for t in (TOOL, ELEMENT, OBSERVATION, MEASURE))
    old_tools = duplicate_ids(tools, "tool_id", TOOL_KEY).checkpoint()
    old_elements = duplicate_ids(elements, "element_id", ELEMENT_KEY).checkpoint()

    def pointing(df: DataFrame, column: str, merged: DataFrame, name: str) -> DataFrame:
        return df.join(merged, F.col(column) == F.col("old_id"), "left_semi").groupBy(F.col(column).alias("old_id")).agg(F.count("*").alias(name))

    none = F.lit(0).cast("bigint")
    tool_report = old_tools.join(pointing(observations, "tool_id", old_tools, "observations"), "old_id", "left").withColumn("measures", none)
    element_report = old_elements.join(pointing(observations, "dataset_2_id", old_elements, "observations"), "old_id", "left") \
        .join(pointing(measures, "measurand_id", old_elements, "measures"), "old_id", "left")
    columns = ["table_name", "old_id", "kept_id", F.coalesce("observations", none).alias("observations"), F.coalesce("measures", none).alias("measures")]
    report = (tool_report.withColumn("table_name", F.lit(TOOL)).select(*columns)
              .union(element_report.withColumn("table_name", F.lit(ELEMENT)).select(*columns))).checkpoint()
    if not report.isEmpty():
        gone = lambda df, id_col, merged: df.join(merged, F.col(id_col) == F.col("old_id"), "left_anti")
        wh.commit(rewrites={
            TOOL: gone(tools, "tool_id", old_tools), ELEMENT: gone(elements, "element_id", old_elements),
            OBSERVATION: repoint(repoint(observations, "tool_id", old_tools), "dataset_2_id", old_elements),
            MEASURE: repoint(measures, "measurand_id", old_elements)})
    return report


MERGE_DUPLICATES_SQL = """
WITH t AS (SELECT tool_id, min(tool_id) OVER (PARTITION BY lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')),
                                                           lower(regexp_replace(version, '^\\s+|\\s+$', '', 'g'))) AS kept
           FROM tool_rows WHERE name IS NOT NULL AND version IS NOT NULL),
e AS (SELECT element_id, min(element_id) OVER (PARTITION BY lower(regexp_replace(type_spec, '^\\s+|\\s+$', '', 'g')),
                                                            lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')), project_id) AS kept
      FROM element_rows WHERE name IS NOT NULL AND type_spec IS NOT NULL AND project_id IS NOT NULL)
SELECT 'tool_rows' AS table_name, tool_id AS old_id, min(kept) AS kept_id,
       (SELECT count(*) FROM observation_rows o WHERE o.tool_id = t.tool_id) AS observations, 0 AS measures
FROM t WHERE kept <> tool_id GROUP BY tool_id
UNION ALL
SELECT 'element_rows', element_id, min(kept), (SELECT count(*) FROM observation_rows o WHERE o.dataset_2_id = e.element_id),
       (SELECT count(*) FROM measure_rows m WHERE m.measurand_id = e.element_id)
FROM e WHERE kept <> element_id GROUP BY element_id
"""


def merge_duplicate_entities(spark: SparkSession, base: str) -> DataFrame:
    """Tools and elements entered several times merged, with the references to them."""
    return merge_duplicates(job_warehouse(spark, base, "merge_duplicate_entities"))
