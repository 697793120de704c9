"""Reports over the stored measures and their dimensions: details, filters, top-k,
profiles, duplicates, percentiles, coverage and time profiles.

All joins are inner equi-joins from the measure fact table to its small dimensions
(metric, element) or to the observation table; Catalyst/AQE broadcasts a side when
its runtime size is under the threshold and uses a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorehouse.functions.numbers import decimal_or_null, is_decimal, real_prefix
from scorehouse.functions.text import ascii_lower, strip_ws
from scorehouse.functions.times import observed_at, observed_at_form, utc_month
from scorehouse.operators.merge import keep_last
from scorehouse.plans.common import job_warehouse
from scorehouse.schema import ELEMENT, MEASURE, METRIC, OBSERVATION, TOOL
from scorehouse.sources.tables import read_table

DECIMAL_SQL = "regexp_matches(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')"
NUM_SQL = f"CASE WHEN {DECIMAL_SQL} THEN CAST(regexp_replace({{c}}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"


def _num_sql(c: str) -> str:
    return NUM_SQL.format(c=c)


def _metric_names(spark, base):
    return read_table(spark, base, METRIC).select("metric_id", F.col("name").alias("metric_name"))


# ---------------------------------------------------------------------------
# details and filters
# ---------------------------------------------------------------------------

MEASURE_DETAIL_SQL = """
SELECT m.measure_id, mc.name AS metric_name, o.name AS observation_name, e.name AS element_name, m.value, m.unit
FROM measure_rows m
JOIN metric_catalog mc ON m.metric_id = mc.metric_id
JOIN observation_rows o ON m.observation_id = o.obs_id
JOIN element_rows e ON m.measurand_id = e.element_id
"""


def detail(measures: DataFrame, metrics: DataFrame, observations: DataFrame, elements: DataFrame) -> DataFrame:
    return (measures.join(metrics.select("metric_id", F.col("name").alias("metric_name")), "metric_id")
            .join(observations.select(F.col("obs_id").alias("observation_id"), F.col("name").alias("observation_name")),
                  "observation_id")
            .join(elements.select(F.col("element_id").alias("measurand_id"), F.col("name").alias("element_name")),
                  "measurand_id")
            .select("measure_id", "metric_name", "observation_name", "element_name", "value", "unit"))


def measure_detail(spark: SparkSession, base: str) -> DataFrame:
    """Measures with their metric, observation and measured element names."""
    return detail(*[read_table(spark, base, t) for t in (MEASURE, METRIC, OBSERVATION, ELEMENT)])


MEASURE_BY_DATASET_SQL = """
SELECT m.measure_id, e.name AS dataset_name, replace(e.name, 'Lang=', '') AS language, mc.name AS metric_name, m.value
FROM measure_rows m
JOIN observation_rows o ON m.observation_id = o.obs_id
JOIN element_rows e ON o.dataset_2_id = e.element_id
JOIN metric_catalog mc ON m.metric_id = mc.metric_id
"""


def measure_by_dataset(spark: SparkSession, base: str) -> DataFrame:
    """Measures with the dataset their observation ran on, reached through observation and element."""
    m = read_table(spark, base, MEASURE)
    o = read_table(spark, base, OBSERVATION).select(F.col("obs_id").alias("observation_id"), "dataset_2_id")
    e = read_table(spark, base, ELEMENT).select(F.col("element_id").alias("dataset_2_id"), F.col("name").alias("dataset_name"))
    return (m.join(o, "observation_id").join(e, "dataset_2_id").join(_metric_names(spark, base), "metric_id")
            .select("measure_id", "dataset_name", F.replace("dataset_name", F.lit("Lang="), F.lit("")).alias("language"),
                    "metric_name", "value"))


FILTER_EQUALS_SQL = """
SELECT m.* FROM measure_rows m
WHERE m.metric_id IN (SELECT metric_id FROM metric_catalog WHERE name = 'faithfulness') AND m.measurand_id = 1
"""


def filter_measures(measures: DataFrame, metrics: DataFrame, metric_name: str, measurand_id: int) -> DataFrame:
    """Measures of the metric named exactly ``metric_name`` on measurand ``measurand_id``; NULL never matches."""
    ids = metrics.where(F.col("name") == metric_name).select("metric_id")
    return (measures.where(F.col("measurand_id") == measurand_id).join(ids, "metric_id", "left_semi")
            .select(*measures.columns))


def filter_equals(spark: SparkSession, base: str) -> DataFrame:
    """Faithfulness measures of measurand 1."""
    return filter_measures(read_table(spark, base, MEASURE), read_table(spark, base, METRIC), "faithfulness", 1)


LISTED_OBSERVATIONS = ["Corvid-13B-Chat", "Juno-70B-Mini", "Halden-7B"]

FILTER_IN_SQL = """
SELECT m.measure_id, o.name AS observation_name, mc.name AS metric_name, m.value
FROM measure_rows m JOIN observation_rows o ON m.observation_id = o.obs_id
JOIN metric_catalog mc ON m.metric_id = mc.metric_id
WHERE o.name IN ('Corvid-13B-Chat', 'Juno-70B-Mini', 'Halden-7B')
"""


def filter_in(spark: SparkSession, base: str, names: list[str] = LISTED_OBSERVATIONS) -> DataFrame:
    """Measures of observations whose name is in ``names`` (exact match)."""
    o = (read_table(spark, base, OBSERVATION).where(F.col("name").isin(names))
         .select(F.col("obs_id").alias("observation_id"), F.col("name").alias("observation_name")))
    return (read_table(spark, base, MEASURE).join(o, "observation_id").join(_metric_names(spark, base), "metric_id")
            .select("measure_id", "observation_name", "metric_name", "value"))


def like_ascii_ci(c, pattern: str):
    """SQL LIKE that ignores the case of ASCII letters only ('%' any run, '_' one character)."""
    return ascii_lower(c).like(pattern.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))


FILTER_LIKE_SQL = """
SELECT obs_id, name FROM observation_rows
WHERE translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE 'corvid%b_chat'
"""


def filter_like(spark: SparkSession, base: str, pattern: str = "corvid%b_chat") -> DataFrame:
    """Observations whose whole name matches ``pattern``, ignoring ASCII case."""
    return read_table(spark, base, OBSERVATION).where(like_ascii_ci("name", pattern)).select("obs_id", "name")


FILTER_THRESHOLD_SQL = f"""
SELECT m.measure_id, mc.name AS metric_name, m.value, {NUM_SQL.format(c='m.value')} AS value_num
FROM measure_rows m JOIN metric_catalog mc ON m.metric_id = mc.metric_id
WHERE {NUM_SQL.format(c='m.value')} > 90
"""


def filter_threshold(spark: SparkSession, base: str, threshold: float = 90.0) -> DataFrame:
    """Measures whose value, read as a number, exceeds ``threshold``."""
    m = read_table(spark, base, MEASURE).withColumn("value_num", decimal_or_null("value"))
    return (m.where(F.col("value_num") > threshold).join(_metric_names(spark, base), "metric_id")
            .select("measure_id", "metric_name", "value", "value_num"))


TOP_K_SQL = f"""
WITH c AS (
  SELECT m.measure_id, mc.name AS metric_name, {NUM_SQL.format(c='m.value')} AS value_num
  FROM measure_rows m JOIN metric_catalog mc ON m.metric_id = mc.metric_id
  WHERE mc.family = 'leaderboard')
SELECT row_number() OVER (ORDER BY value_num DESC, measure_id) AS rank, measure_id, metric_name, value_num
FROM c WHERE value_num IS NOT NULL ORDER BY value_num DESC, measure_id LIMIT 50
"""


def top_k(spark: SparkSession, base: str, k: int = 50) -> DataFrame:
    """The ``k`` leaderboard-metric measures with the highest numeric values.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, never a full sort.
    """
    metrics = (read_table(spark, base, METRIC).where(F.col("family") == "leaderboard")
               .select("metric_id", F.col("name").alias("metric_name")))
    cand = (read_table(spark, base, MEASURE).withColumn("value_num", decimal_or_null("value"))
            .where(F.col("value_num").isNotNull()).join(metrics, "metric_id"))
    top = cand.orderBy(F.col("value_num").desc(), F.col("measure_id").asc()).limit(k)
    w = Window.orderBy(F.col("value_num").desc(), F.col("measure_id").asc())
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"), "measure_id", "metric_name", "value_num")


# ---------------------------------------------------------------------------
# catalog listings and counts
# ---------------------------------------------------------------------------

COUNTED_TABLES = ["metric_catalog", "element_rows", "tool_rows", "observation_rows", "measure_rows", "leaderboard_rows",
                  "bias_evaluations", "bias_responses", "run_configs", "rag_results", "long_results"]


TABLE_COUNTS_SQL = "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in COUNTED_TABLES)


def table_counts(spark: SparkSession, base: str, tables: list[str] = COUNTED_TABLES) -> DataFrame:
    """Row count of every table, as one plan (one aggregate per scan, unioned)."""
    parts = [read_table(spark, base, t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
             for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LIST_METRICS_SQL = """
SELECT metric_id, name, min(description) AS description FROM metric_catalog GROUP BY 1, 2 ORDER BY 1, 2
"""


def list_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Metrics grouped by id and name with their smallest description, sorted by id."""
    return (read_table(spark, base, METRIC).groupBy("metric_id", "name").agg(F.min("description").alias("description"))
            .orderBy("metric_id", "name"))


SCAN_TABLE_QUERY = "SELECT metric_id, name FROM {metric_catalog} WHERE family = 'leaderboard'"

SCAN_TABLE_SQL = "SELECT metric_id, name FROM metric_catalog WHERE family = 'leaderboard'"


def scan_query(spark: SparkSession, base: str, query: str, tables: list[str]) -> DataFrame:
    """Run a caller's Spark SQL over warehouse tables, referenced as ``{name}`` placeholders."""
    return spark.sql(query, **{t: read_table(spark, base, t) for t in tables})


def scan_table(spark: SparkSession, base: str) -> DataFrame:
    """Id and name of every leaderboard metric, as a batch loader's metric query."""
    return scan_query(spark, base, SCAN_TABLE_QUERY, [METRIC])


# ---------------------------------------------------------------------------
# value parsing
# ---------------------------------------------------------------------------

TEXT_TO_REAL_SQL = f"""
SELECT measure_id, value,
       CASE WHEN value IS NULL THEN NULL
            ELSE coalesce(TRY_CAST(nullif(regexp_extract(regexp_replace(value, '^\\s+', ''),
                                   '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?', 0), '') AS DOUBLE), 0.0) END AS real_value,
       {NUM_SQL.format(c='value')} AS strict_value
FROM measure_rows
"""


def text_to_real(spark: SparkSession, base: str) -> DataFrame:
    """Measure values read as a store's REAL cast reads them, and strictly."""
    return read_table(spark, base, MEASURE).select("measure_id", "value", real_prefix("value").alias("real_value"),
                                                   decimal_or_null("value").alias("strict_value"))


PARSE_OBSERVED_AT_SQL = """
WITH f AS (
  SELECT obs_id, when_observed,
         CASE WHEN regexp_matches(when_observed, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z$') THEN 'Z'
              WHEN regexp_matches(when_observed, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\+0000$') THEN 'offset'
              WHEN regexp_matches(when_observed, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$') THEN 'naive' END AS shape
  FROM observation_rows),
p AS (
  SELECT obs_id, when_observed, shape,
         CAST(CASE shape WHEN 'Z' THEN try_strptime(replace(when_observed, 'Z', ' +0000'), '%Y-%m-%dT%H:%M:%S %z')
                         WHEN 'offset' THEN try_strptime(substr(when_observed, 1, 19) || ' ' || substr(when_observed, 20), '%Y-%m-%dT%H:%M:%S %z')
                         WHEN 'naive' THEN try_strptime(when_observed || ' +0000', '%Y-%m-%d %H:%M:%S %z') END AS TIMESTAMP) AS observed_at
  FROM f)
SELECT obs_id, when_observed, observed_at, CASE WHEN observed_at IS NOT NULL THEN shape END AS form FROM p
"""


def parse_observed_at(spark: SparkSession, base: str) -> DataFrame:
    """Observation times parsed from their three text forms."""
    return read_table(spark, base, OBSERVATION).select("obs_id", "when_observed",
                                                       observed_at("when_observed").alias("observed_at"),
                                                       observed_at_form("when_observed").alias("form"))


OBSERVATION_TIME_PROFILE_SQL = """
SELECT CASE WHEN regexp_matches(when_observed, '^\\d{4}-\\d{2}-\\d{2}(T\\d{2}:\\d{2}:\\d{2}(Z|\\+0000)| \\d{2}:\\d{2}:\\d{2})$')
              AND try_strptime(substr(when_observed, 1, 19), ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S']) IS NOT NULL
            THEN substr(when_observed, 1, 7) END AS month,
       count(*) AS observations, count(DISTINCT tool_id) AS tools
FROM observation_rows GROUP BY 1
"""


def observation_time_profile(spark: SparkSession, base: str) -> DataFrame:
    """Observations and distinct tools per UTC month of the observed time (NULL month: no time)."""
    return (read_table(spark, base, OBSERVATION).groupBy(utc_month("when_observed").alias("month"))
            .agg(F.count(F.lit(1)).alias("observations"), F.count_distinct("tool_id").alias("tools")))


# ---------------------------------------------------------------------------
# profiles, duplicates, de-duplication
# ---------------------------------------------------------------------------

METRIC_VALUE_PROFILE_SQL = f"""
SELECT m.metric_id, any_value(mc.name) AS name, count(*) AS rows,
       count(*) FILTER (WHERE {DECIMAL_SQL.format(c='m.value')}) AS numeric,
       count(*) FILTER (WHERE m.value = 'Not Available' OR regexp_replace(m.value, '^\\s+|\\s+$', '', 'g') = '') AS not_available,
       min({NUM_SQL.format(c='m.value')}) AS min_value, max({NUM_SQL.format(c='m.value')}) AS max_value,
       avg({NUM_SQL.format(c='m.value')}) AS mean_value, count(DISTINCT m.observation_id) AS observations
FROM measure_rows m LEFT JOIN metric_catalog mc ON m.metric_id = mc.metric_id
GROUP BY m.metric_id
"""


def value_profile(measures: DataFrame, metrics: DataFrame) -> DataFrame:
    num = decimal_or_null("value")
    prof = (measures.groupBy("metric_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_decimal("value")).alias("numeric"),
                 F.count_if((F.col("value") == "Not Available") | (strip_ws("value") == "")).alias("not_available"),
                 F.min(num).alias("min_value"), F.max(num).alias("max_value"), F.avg(num).alias("mean_value"),
                 F.count_distinct("observation_id").alias("observations")))
    names = metrics.groupBy("metric_id").agg(F.min("name").alias("name"))
    return prof.join(names, "metric_id", "left").select(
        "metric_id", "name", "rows", "numeric", "not_available", "min_value", "max_value", "mean_value", "observations")


def metric_value_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per metric: rows, numeric rows, missing markers, range, mean and distinct observations."""
    return value_profile(read_table(spark, base, MEASURE), read_table(spark, base, METRIC))


MEASURE_CONTENT = ["metric_id", "observation_id", "measurand_id", "value", "unit", "error", "uncertainty"]

DUPLICATE_MEASURE_REPORT_SQL = """
SELECT min(measure_id) AS first_id, count(*) AS copies, metric_id, observation_id, measurand_id, value
FROM measure_rows GROUP BY metric_id, observation_id, measurand_id, value, unit, error, uncertainty
HAVING count(*) > 1
"""


def duplicate_measure_report(spark: SparkSession, base: str) -> DataFrame:
    """Groups of measures equal in every column but the id (NULLs equal)."""
    return (read_table(spark, base, MEASURE).groupBy(*MEASURE_CONTENT)
            .agg(F.min("measure_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("first_id", "copies", "metric_id", "observation_id", "measurand_id", "value"))


REPLACE_MEASURES_SQL = """
SELECT measure_id, metric_id, observation_id, measurand_id, value, unit, error, uncertainty FROM (
  SELECT *, row_number() OVER (PARTITION BY observation_id, metric_id, measurand_id ORDER BY measure_id DESC) AS rn
  FROM measure_rows) WHERE rn = 1
"""


def latest_measures(measures: DataFrame) -> DataFrame:
    """One measure per (observation, metric, measurand), NULLs equal: the highest measure_id."""
    kept = keep_last(measures, ["observation_id", "metric_id", "measurand_id"], ["measure_id"])
    return kept.select(*measures.columns)


def replace_measures(spark: SparkSession, base: str) -> DataFrame:
    """Rewrite the measure table keeping the latest import per observation, metric and measurand."""
    wh = job_warehouse(spark, base, "replace_measures")
    return wh.overwrite(MEASURE, latest_measures(wh.read(MEASURE)))


# ---------------------------------------------------------------------------
# approximate aggregates
# ---------------------------------------------------------------------------

def approx_measure_percentiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Per metric: exact count of numeric values and approximate 5th, 50th, 95th percentiles.

    ``percentile_approx`` merges partial sketches, so a metric holding a large share of
    all rows is summarised map-side and never gathered into one task.
    """
    num = decimal_or_null("value")
    agg = (read_table(spark, base, MEASURE).select("metric_id", num.alias("v")).where(F.col("v").isNotNull())
           .groupBy("metric_id")
           .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("v", [0.05, 0.5, 0.95], accuracy).alias("p")))
    names = read_table(spark, base, METRIC).groupBy("metric_id").agg(F.min("name").alias("name"))
    return agg.join(names, "metric_id", "left").select(
        "metric_id", "name", "n", F.col("p")[0].alias("p05"), F.col("p")[1].alias("p50"), F.col("p")[2].alias("p95"))


def approx_distinct_models_per_metric(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Per metric name: estimated distinct models (HyperLogLog++, ~1% error) and exact rows."""
    return (read_table(spark, base, "long_results").groupBy("metric_name")
            .agg(F.approx_count_distinct("model_name", rsd).alias("models_est"), F.count(F.lit(1)).alias("rows")))


# ---------------------------------------------------------------------------
# relationships and coverage
# ---------------------------------------------------------------------------

RELATED_ROWS_SQL = """
SELECT t.tool_id, coalesce(list_sort(list(o.obs_id) FILTER (WHERE o.obs_id IS NOT NULL)), []) AS obs_ids,
       count(o.obs_id) AS n
FROM tool_rows t LEFT JOIN observation_rows o ON o.tool_id = t.tool_id GROUP BY t.tool_id
"""


def related_rows(spark: SparkSession, base: str) -> DataFrame:
    """Each tool with the sorted ids of its observations (the tool-to-observation relationship)."""
    obs = (read_table(spark, base, OBSERVATION).where(F.col("tool_id").isNotNull())
           .groupBy("tool_id").agg(F.sort_array(F.collect_list("obs_id")).alias("obs_ids")))
    out = read_table(spark, base, TOOL).select("tool_id").join(obs, "tool_id", "left")
    ids = F.coalesce(F.col("obs_ids"), F.array().cast("array<bigint>"))
    return out.select("tool_id", ids.alias("obs_ids"), F.size(ids).cast("bigint").alias("n"))


TOOL_MEASURE_COVERAGE_SQL = """
WITH o AS (SELECT obs_id, tool_id FROM observation_rows WHERE tool_id IS NOT NULL),
oc AS (SELECT tool_id, count(*) AS observations FROM o GROUP BY 1),
mc AS (SELECT o.tool_id, count(*) AS measures, count(DISTINCT m.metric_id) AS metrics
       FROM measure_rows m JOIN o ON m.observation_id = o.obs_id GROUP BY 1)
SELECT t.tool_id, t.name, coalesce(oc.observations, 0) AS observations, coalesce(mc.measures, 0) AS measures,
       coalesce(mc.metrics, 0) AS metrics
FROM tool_rows t LEFT JOIN oc ON t.tool_id = oc.tool_id LEFT JOIN mc ON t.tool_id = mc.tool_id
"""


def tool_measure_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Observations, measures and distinct metrics per tool, zeros for tools never measured.

    Measures are first reduced per (observation, metric) so the join to observations
    carries one row per pair instead of one per measure.
    """
    obs = read_table(spark, base, OBSERVATION).where(F.col("tool_id").isNotNull()).select("obs_id", "tool_id")
    per_obs = (read_table(spark, base, MEASURE).where(F.col("observation_id").isNotNull())
               .groupBy("observation_id", "metric_id").agg(F.count(F.lit(1)).alias("k")))
    per_tool_metric = (per_obs.join(obs, per_obs["observation_id"] == obs["obs_id"])
                       .groupBy("tool_id", "metric_id").agg(F.sum("k").alias("k")))
    measures = per_tool_metric.groupBy("tool_id").agg(F.sum("k").alias("measures"), F.count("metric_id").alias("metrics"))
    observations = obs.groupBy("tool_id").agg(F.count(F.lit(1)).alias("observations"))
    return (read_table(spark, base, TOOL).select("tool_id", "name")
            .join(observations, "tool_id", "left").join(measures, "tool_id", "left")
            .select("tool_id", "name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                         for c in ("observations", "measures", "metrics")]))


LATEST_OBSERVATION_SQL = """
WITH o AS (
  SELECT obs_id, tool_id,
         CASE WHEN regexp_matches(when_observed, '^\\d{4}-\\d{2}-\\d{2}(T\\d{2}:\\d{2}:\\d{2}(Z|\\+0000)| \\d{2}:\\d{2}:\\d{2})$')
              THEN try_strptime(CASE WHEN when_observed LIKE '% %' THEN when_observed || ' +0000'
                                     WHEN when_observed LIKE '%Z' THEN replace(when_observed, 'Z', ' +0000')
                                     ELSE substr(when_observed, 1, 19) || ' ' || substr(when_observed, 20) END,
                                ['%Y-%m-%d %H:%M:%S %z', '%Y-%m-%dT%H:%M:%S %z']) END AS t
  FROM observation_rows WHERE tool_id IS NOT NULL)
SELECT t.tool_id, t.name, count(o.t) AS timed_observations, CAST(max(o.t) AS TIMESTAMP) AS latest_observed_at,
       arg_max(o.obs_id, struct_pack(t := o.t, id := o.obs_id)) FILTER (WHERE o.t IS NOT NULL) AS latest_obs_id
FROM tool_rows t LEFT JOIN o ON o.tool_id = t.tool_id GROUP BY t.tool_id, t.name
"""


def latest_observations(tools: DataFrame, observations: DataFrame) -> DataFrame:
    """Per tool: how many of its observations have a readable time, the latest such time, and
    the observation holding it (the highest obs_id among equal times). Tools with none get
    0 and NULLs."""
    timed = (observations.where(F.col("tool_id").isNotNull())
             .select("tool_id", "obs_id", observed_at("when_observed").alias("t")).where(F.col("t").isNotNull()))
    per_tool = timed.groupBy("tool_id").agg(
        F.count(F.lit(1)).alias("timed_observations"), F.max("t").alias("latest_observed_at"),
        F.max_by("obs_id", F.struct("t", "obs_id")).alias("latest_obs_id"))
    return (tools.select("tool_id", "name").join(per_tool, "tool_id", "left")
            .select("tool_id", "name", F.coalesce("timed_observations", F.lit(0)).alias("timed_observations"),
                    "latest_observed_at", "latest_obs_id"))


def tool_latest_observation(spark: SparkSession, base: str) -> DataFrame:
    """Each tool's most recent observation time, read from the three text forms."""
    return latest_observations(read_table(spark, base, TOOL), read_table(spark, base, OBSERVATION))


DATASET_COVERAGE_SQL = f"""
WITH d AS (SELECT element_id, name FROM element_rows WHERE lower(type_spec) = 'dataset'),
o AS (SELECT dataset_2_id AS element_id, count(*) AS observations FROM observation_rows GROUP BY 1),
m AS (SELECT DISTINCT observation_id, metric_id FROM measure_rows WHERE {DECIMAL_SQL.format(c='value')}),
c AS (SELECT o.dataset_2_id AS element_id, m.metric_id, count(*) AS measured
      FROM m JOIN observation_rows o ON m.observation_id = o.obs_id GROUP BY 1, 2)
SELECT d.element_id, k.metric_id, d.name AS dataset_name, k.name AS metric_name,
       coalesce(o.observations, 0) AS observations, coalesce(c.measured, 0) AS measured
FROM d CROSS JOIN metric_catalog k LEFT JOIN o USING (element_id)
LEFT JOIN c ON c.element_id = d.element_id AND c.metric_id = k.metric_id
"""


def dataset_coverage(elements: DataFrame, metrics: DataFrame, observations: DataFrame, measures: DataFrame) -> DataFrame:
    """For every dataset element and metric, the dataset's observations and how many of them have a numeric value
    of the metric. Pairs that were never measured have 0.

    Measures are reduced to distinct pairs of observation and metric, and these to counts per dataset, before they
    meet the grid of datasets and metrics. The grid has exactly the rows of the report.
    """
    datasets = elements.where(F.lower("type_spec") == "dataset").select("element_id", F.col("name").alias("dataset_name"))
    ran_on = observations.where("dataset_2_id is not null").select("obs_id", F.col("dataset_2_id").alias("element_id"))
    ran_on = ran_on.join(datasets.select("element_id"), "element_id", "left_semi")
    totals = ran_on.groupBy("element_id").agg(F.count("*").alias("observations"))
    valued = measures.where(is_decimal("value")).select(F.col("observation_id").alias("obs_id"), "metric_id").distinct()
    measured = valued.join(ran_on, "obs_id").groupBy("element_id", "metric_id").agg(F.count("*").alias("measured"))
    grid = datasets.join(totals, "element_id", "left").crossJoin(metrics.select("metric_id", F.col("name").alias("metric_name")))
    return grid.join(measured, ["element_id", "metric_id"], "left").select(
        "element_id", "metric_id", "dataset_name", "metric_name", F.coalesce("observations", F.lit(0)).alias("observations"),
        F.coalesce("measured", F.lit(0)).alias("measured"))


def metric_coverage_by_dataset(spark: SparkSession, base: str) -> DataFrame:
    """Which datasets lack which metrics."""
    return dataset_coverage(*(read_table(spark, base, t) for t in (ELEMENT, METRIC, OBSERVATION, MEASURE)))
