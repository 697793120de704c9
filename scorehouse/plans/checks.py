"""Warehouse integrity jobs: required columns, unique keys, foreign keys, enum domains,
pairing counts, spec validation and dataset choice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorehouse.operators.checks import duplicate_keys, fail_if, null_counts, orphans, outside_domain, spec_problems
from scorehouse.schema import ELEMENT, ELEMENT_TYPES, FOREIGN_KEYS, ID_COLUMNS, LICENSING, METRIC, OBSERVATION, \
    REQUIRED_TABLES, TABLE_SCHEMAS, TOOL
from scorehouse.sources.tables import read_table


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _columns(table: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in TABLE_SCHEMAS[table].split(",")]


CHECK_REQUIRED_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {t}"
    for t in REQUIRED_TABLES for c in _columns(t))


def check_required(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """NULL count of every column of the snapshot tables, all of whose columns are required."""
    out = _union([null_counts(read_table(spark, base, t), t) for t in REQUIRED_TABLES])
    return fail_if(out, F.col("null_count") > 0, "required column holds NULLs") if strict else out


CHECK_UNIQUE_SQL = """
SELECT 'metric_catalog' AS table_name, concat_ws('|', type_spec, name) AS key_text, count(*) AS rows,
       list_sort(list(metric_id)) AS ids FROM metric_catalog GROUP BY type_spec, name HAVING count(*) > 1
UNION ALL
SELECT 'element_rows', concat_ws('|', type_spec, name, CAST(project_id AS VARCHAR)), count(*), list_sort(list(element_id))
FROM element_rows GROUP BY type_spec, name, project_id HAVING count(*) > 1
"""


def check_unique(spark: SparkSession, base: str) -> DataFrame:
    """Duplicate natural keys: metric (type_spec, name) and element (type_spec, name, project_id)."""
    return _union([
        duplicate_keys(read_table(spark, base, METRIC), METRIC, ["type_spec", "name"], "metric_id"),
        duplicate_keys(read_table(spark, base, ELEMENT), ELEMENT, ["type_spec", "name", "project_id"], "element_id"),
    ])


CHECK_FOREIGN_KEYS_SQL = """
SELECT 'measure_rows' AS table_name, 'metric_id' AS column_name, measure_id AS row_id, metric_id AS bad_value
FROM measure_rows WHERE metric_id IS NOT NULL AND metric_id NOT IN (SELECT metric_id FROM metric_catalog)
UNION ALL SELECT 'measure_rows', 'observation_id', measure_id, observation_id FROM measure_rows
WHERE observation_id IS NOT NULL AND observation_id NOT IN (SELECT obs_id FROM observation_rows)
UNION ALL SELECT 'measure_rows', 'measurand_id', measure_id, measurand_id FROM measure_rows
WHERE measurand_id IS NOT NULL AND measurand_id NOT IN (SELECT element_id FROM element_rows)
UNION ALL SELECT 'observation_rows', 'dataset_2_id', obs_id, dataset_2_id FROM observation_rows
WHERE dataset_2_id IS NOT NULL AND dataset_2_id NOT IN (SELECT element_id FROM element_rows)
UNION ALL SELECT 'observation_rows', 'tool_id', obs_id, tool_id FROM observation_rows
WHERE tool_id IS NOT NULL AND tool_id NOT IN (SELECT tool_id FROM tool_rows)
"""


def check_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose foreign key points to no parent row (NULL keys are not orphans)."""
    return _union([
        orphans(read_table(spark, base, child), child, col, ID_COLUMNS[child], read_table(spark, base, parent), pkey)
        for child, col, parent, pkey in FOREIGN_KEYS
    ])


CHECK_ENUMS_SQL = """
SELECT 'tool_rows' AS table_name, 'licensing' AS column_name, tool_id AS row_id, licensing AS value FROM tool_rows
WHERE licensing IS NOT NULL AND licensing NOT IN ('Proprietary', 'Open_source')
UNION ALL
SELECT 'element_rows', 'type_spec', element_id, type_spec FROM element_rows
WHERE type_spec IS NOT NULL AND type_spec NOT IN ('dataset', 'model', 'feature')
"""


def check_enums(spark: SparkSession, base: str) -> DataFrame:
    """Tool licensing and element type values outside their declared domains."""
    return _union([
        outside_domain(read_table(spark, base, TOOL), TOOL, "licensing", "tool_id", LICENSING),
        outside_domain(read_table(spark, base, ELEMENT), ELEMENT, "type_spec", "element_id", ELEMENT_TYPES),
    ])


CHECK_COUNTS_SQL = """
WITH e AS (SELECT count(DISTINCT eval_id) AS evaluations FROM observation_rows),
t AS (SELECT count(*) AS tools FROM tool_rows)
SELECT evaluations, tools, least(evaluations, tools) AS pairs,
       CASE WHEN evaluations = tools THEN 'equal' ELSE 'unequal' END AS status FROM e, t
"""


def pairing_counts(evaluations: DataFrame, tools: DataFrame, strict: bool = False) -> DataFrame:
    """One row: distinct evaluations, tools, pairs and 'equal'/'unequal'. An empty side fails
    the job, and so does 'unequal' in strict mode."""
    tool_count = tools.agg(F.count(F.lit(1))).scalar()
    e = evaluations.agg(F.count_distinct("eval_id").alias("evaluations"))
    row = e.withColumn("tools", tool_count).select(
        "evaluations", "tools", F.least("evaluations", "tools").alias("pairs"),
        F.when(F.col("evaluations") == F.col("tools"), F.lit("equal")).otherwise(F.lit("unequal")).alias("status"))
    row = fail_if(row, (F.col("evaluations") == 0) | (F.col("tools") == 0), "no evaluations or no tools to pair")
    if strict:
        row = fail_if(row, F.col("status") == "unequal", "evaluation and tool counts differ")
    return row


def check_counts(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Evaluation and tool counts before positional pairing."""
    return pairing_counts(read_table(spark, base, OBSERVATION), read_table(spark, base, TOOL), strict)


OBSERVATION_SPEC = {"name": "name", "description": "description", "observer": "observer",
                    "when_observed": "when_observed", "tool_id": "tool_id", "eval_id": "eval_id", "run_label": "run_name"}


VALIDATE_SPEC_TARGETS_SQL = """
WITH spec(c) AS (VALUES ('name'), ('description'), ('observer'), ('when_observed'), ('tool_id'), ('eval_id'), ('run_label')),
target AS (SELECT column_name AS c FROM information_schema.columns WHERE table_name = 'observation_rows')
SELECT 'unknown column' AS kind, c AS column_name FROM spec WHERE c NOT IN (SELECT c FROM target)
UNION ALL
SELECT 'unmapped required', c FROM target WHERE c NOT IN (SELECT c FROM spec) AND c <> 'obs_id'
"""


def validate_spec_targets(spark: SparkSession, base: str, spec: dict = OBSERVATION_SPEC) -> DataFrame:
    """Problems of an observation mapping spec against the observation table's schema."""
    schema = read_table(spark, base, OBSERVATION).schema
    return spec_problems(spark, schema, list(spec), "obs_id")


CHOOSE_DATASET_SQL = """
SELECT 'lowest' AS policy, min(element_id) AS dataset_id, count(*) AS datasets FROM element_rows WHERE lower(type_spec) = 'dataset'
UNION ALL
SELECT 'highest', max(element_id), count(*) FROM element_rows WHERE lower(type_spec) = 'dataset'
"""


def dataset_choice(elements: DataFrame, policies: list[str]) -> DataFrame:
    """One row per policy ('single', 'lowest', 'highest'): the chosen dataset element id and
    how many datasets exist. No dataset fails every policy; 'single' fails unless there is exactly one."""
    stats = (elements.where(F.lower(F.col("type_spec")) == "dataset")
             .agg(F.count(F.lit(1)).alias("datasets"), F.min("element_id").alias("lo"), F.max("element_id").alias("hi")))
    parts = []
    for p in policies:
        pick = {"lowest": F.col("lo"), "highest": F.col("hi"), "single": F.col("lo")}[p]
        part = stats.select(F.lit(p).alias("policy"), pick.alias("dataset_id"), "datasets")
        part = fail_if(part, F.col("datasets") == 0, "no dataset to choose")
        if p == "single":
            part = fail_if(part, F.col("datasets") != 1, "policy 'single' needs exactly one dataset")
        parts.append(part)
    return _union(parts)


def choose_dataset(spark: SparkSession, base: str) -> DataFrame:
    """The dataset new observations would use under the 'lowest' and 'highest' policies."""
    return dataset_choice(read_table(spark, base, ELEMENT), ["lowest", "highest"])
