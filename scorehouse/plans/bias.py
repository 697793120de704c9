"""Bias-test runs: verdict counts and pass rates checked against each run's tolerance,
run-config flattening, run-tree ingestion, and reports over all runs.

Rows come from ``<run>/<language>/<model>/`` folders (``run_id``, ``lang_folder``,
``model_folder``); each folder has one run configuration (``run_configs``; copies of a
folder's config may repeat).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorehouse.functions.json import parse_config, parse_variant
from scorehouse.functions.text import strip_ws
from scorehouse.operators.ordinals import assign_ids_above
from scorehouse.plans.common import job_warehouse, write_report
from scorehouse.schema import MEASURE, METRIC, OBSERVATION
from scorehouse.session import shared_dir
from scorehouse.sources.tables import read_table
from scorehouse.sources.warehouse import Warehouse

FOLDER = ["run_id", "lang_folder", "model_folder"]
SLICE = FOLDER + ["provider", "model", "concern", "language", "input_type", "reflection_type"]
EVALUATION_COLUMNS = ["run_id", "lang_folder", "model_folder", "file_name", "provider", "model", "concern", "language",
                      "input_type", "reflection_type", "template", "oracle_evaluation", "oracle_prediction", "evaluation"]


def verdict(c="evaluation") -> Column:
    """'Passed', 'Failed' or 'Error' for a verdict text in any case and padding, else NULL."""
    t = F.lower(strip_ws(c))
    return (F.when(t == "passed", F.lit("Passed")).when(t == "failed", F.lit("Failed"))
            .when(t == "error", F.lit("Error")))


def normal_concern(c="concern") -> Column:
    return F.lower(strip_ws(c))


def row_digest(cols: list[str]) -> Column:
    """SHA-256 of the row's values (NULL distinct from empty text). De-duplicating on it
    shuffles 32 bytes per row instead of long template texts."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def distinct_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Whole-row de-duplication: rows equal in every column are kept once."""
    rest = [c for c in df.columns if c not in keys]
    return df.withColumn("_digest", row_digest(rest)).dropDuplicates(keys + ["_digest"]).drop("_digest")


# ---------------------------------------------------------------------------
# configs
# ---------------------------------------------------------------------------

def parsed_configs(configs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid configs with a typed ``cfg`` column, invalid config rows). A leading byte-order
    mark is ignored; text that is not valid JSON is invalid."""
    parsed = configs.select(*FOLDER, "config_json", parse_config("config_json").alias("cfg"))
    return parsed.where(F.col("cfg").isNotNull()).drop("config_json"), parsed.where(F.col("cfg").isNull()).drop("cfg")


def requirements(configs: DataFrame) -> DataFrame:
    """One row per folder and element of ``config.requirements`` (copies of a folder's config
    count once)."""
    valid, _ = parsed_configs(configs)
    exploded = valid.select(*FOLDER, F.posexplode(F.col("cfg.config.requirements")).alias("req_pos", "req"),
                            F.col("cfg.config.timestamp").alias("timestamp_ms"),
                            F.col("cfg.config.temperature").alias("temperature"))
    return exploded.dropDuplicates(FOLDER + ["req_pos"])


def config_requirement_table(configs: DataFrame) -> DataFrame:
    r = F.col("req")
    return requirements(configs).select(
        *FOLDER, F.col("req_pos").cast("bigint").alias("req_pos"), r["name"].alias("req_name"),
        normal_concern(r["concern"]).alias("concern"), r["tolerance"].alias("tolerance"), r["delta"].alias("delta"),
        r["languages"].alias("languages"), r["inputs"].alias("inputs"), r["reflections"].alias("reflections"),
        F.size(r["communities"]).cast("bigint").alias("communities"), "timestamp_ms", "temperature")


CONFIG_REQUIREMENTS_SQL_BODY = """
cfg AS (SELECT DISTINCT run_id, lang_folder, model_folder, CAST(t AS JSON) AS j
        FROM (SELECT *, regexp_replace(config_json, '^\ufeff', '') AS t FROM run_configs) WHERE json_valid(t)),
req AS (SELECT run_id, lang_folder, model_folder, j,
               unnest(json_extract(j, '$.config.requirements[*]')) AS r,
               generate_subscripts(json_extract(j, '$.config.requirements[*]'), 1) - 1 AS req_pos
        FROM cfg)"""

CONFIG_REQUIREMENTS_SQL = "WITH " + CONFIG_REQUIREMENTS_SQL_BODY + """
SELECT run_id, lang_folder, model_folder, req_pos, r->>'name' AS req_name,
       lower(regexp_replace(r->>'concern', '^\\s+|\\s+$', '', 'g')) AS concern,
       CAST(r->>'tolerance' AS DOUBLE) AS tolerance, CAST(r->>'delta' AS DOUBLE) AS delta,
       json_extract_string(r, '$.languages[*]') AS languages, json_extract_string(r, '$.inputs[*]') AS inputs,
       json_extract_string(r, '$.reflections[*]') AS reflections, len(json_keys(r->'communities')) AS communities,
       CAST(j->>'$.config.timestamp' AS BIGINT) AS timestamp_ms, CAST(j->>'$.config.temperature' AS DOUBLE) AS temperature
FROM req
"""


def config_requirements(spark: SparkSession, base: str) -> DataFrame:
    """Each run folder's bias-test requirements, reporting configs that are not valid JSON."""
    wh = job_warehouse(spark, base, "config_requirements")
    configs = read_table(spark, base, "run_configs")
    write_report(wh, "invalid_configs", parsed_configs(configs)[1])
    return config_requirement_table(configs)


def tolerances(configs: DataFrame) -> DataFrame:
    """Per folder and concern (lower-cased), the tolerance of the first requirement with that concern."""
    req = requirements(configs)
    return (req.groupBy(*FOLDER, normal_concern(F.col("req.concern")).alias("concern"))
            .agg(F.min_by(F.col("req.tolerance"), F.col("req_pos")).alias("tolerance")))


def flatten_json(df: DataFrame, keys: list[str], text_col: str, sep: str = "_") -> DataFrame:
    """One row per scalar leaf of each JSON document: ``param_name`` is the path of object keys
    and array positions joined with ``sep``; ``param_value`` the leaf as text (strings unquoted,
    JSON null as NULL) and ``param_type`` its type. Empty objects and arrays give no rows.

    The documents are walked level by level with ``variant_explode``; each level's containers
    are checkpointed so the plan stays flat however deep the documents are.
    """
    spark = df.sparkSession
    shared_dir(spark)
    frontier = (df.select(*keys, parse_variant(text_col).alias("v"))
                .where(F.col("v").isNotNull())
                .withColumn("path", F.lit(None).cast("string")))
    kind = F.schema_of_variant(F.col("v"))
    container = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    leaves = []
    while True:
        leaves.append(frontier.where(~container).select(
            *keys, F.col("path").alias("param_name"), F.variant_get(F.col("v"), "$", "string").alias("param_value"),
            kind.alias("param_type")))
        nested = frontier.where(container).checkpoint()
        if nested.isEmpty():
            break
        step = F.coalesce(F.col("e.key"), F.col("e.pos").cast("string"))
        frontier = (nested.alias("n").lateralJoin(spark.tvf.variant_explode(F.col("n.v").outer()).alias("e"))
                    .select(*[F.col(f"n.{k}").alias(k) for k in keys],
                            F.when(F.col("n.path").isNull(), step).otherwise(F.concat(F.col("n.path"), F.lit(sep), step)).alias("path"),
                            F.col("e.value").alias("v")))
    out = leaves[0]
    for part in leaves[1:]:
        out = out.unionByName(part)
    return out.where(F.col("param_name").isNotNull())


def flatten_config(spark: SparkSession, base: str) -> DataFrame:
    """Every run folder's config flattened to parameter name and value pairs."""
    wh = job_warehouse(spark, base, "flatten_config")
    configs = read_table(spark, base, "run_configs")
    write_report(wh, "invalid_configs", parsed_configs(configs)[1])
    flat = flatten_json(configs, FOLDER, "config_json")
    return flat.dropDuplicates(FOLDER + ["param_name"]).drop("param_type")


RUN_PARAMETERS_SQL = """
WITH cfg AS (SELECT DISTINCT run_id, lang_folder, model_folder, CAST(t AS JSON) AS j
             FROM (SELECT *, regexp_replace(config_json, '^\ufeff', '') AS t FROM run_configs) WHERE json_valid(t)),
c AS (SELECT *, dense_rank() OVER (ORDER BY run_id, lang_folder, model_folder) AS conf_id FROM cfg)
SELECT DISTINCT conf_id, concat_ws('/', run_id, lang_folder, model_folder) AS conf_name,
       regexp_replace(regexp_replace(replace(t.fullkey, '"', ''), '^\\$\\.?', ''), '[.\\[]', '_', 'g').replace(']', '') AS name,
       CASE WHEN t.type IN ('VARCHAR', 'BOOLEAN') THEN t.atom->>'$' END AS text,
       CASE WHEN t.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(t.atom AS DOUBLE) END AS number
FROM c, json_tree(c.j) t WHERE t.type NOT IN ('OBJECT', 'ARRAY')
"""


def store_parameters(wh: Warehouse, configs: DataFrame) -> DataFrame:
    """One configuration per run folder with a valid config, and one parameter for each scalar in it: ``conf_id, conf_name, name,
    text, number``. Folders whose configuration is there already keep it; invalid configs are reported. Both
    tables change in one commit."""
    write_report(wh, "invalid_configs", parsed_configs(configs)[1])
    valid = configs.where(parse_variant("config_json").isNotNull()).dropDuplicates(FOLDER).withColumn("conf_name", F.concat_ws("/", *FOLDER)).checkpoint()
    known = wh.read("configuration").groupBy(F.col("name").alias("conf_name")).agg(F.min("id").alias("conf_id")).checkpoint()
    new = assign_ids_above(valid.join(known, "conf_name", "left_anti").select(*FOLDER, "conf_name"), wh.read("configuration"), "id", FOLDER).checkpoint()
    ids = known.union(new.select("conf_name", "id"))
    number = F.col("param_type").rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")
    flat = flatten_json(valid.select("conf_name", "config_json"), ["conf_name"], "config_json").join(ids, "conf_name").select(
        "conf_id", "conf_name", F.col("param_name").alias("name"), F.when(~number, F.col("param_value")).alias("text"),
        F.when(number, F.col("param_value").try_cast("double")).alias("number"), "param_value")
    flat = flat.dropDuplicates(["conf_id", "name"]).checkpoint()
    if not new.isEmpty():
        added = flat.join(new.select("conf_name"), "conf_name", "left_semi")
        wh.commit(appends={"configuration": new.select("id", F.col("conf_name").alias("name"), F.lit("bias-test run").alias("description")),
                           "parameter": added.select("conf_id", "name", F.col("param_value").alias("value"))})
    return flat.drop("param_value")


def load_run_parameters(spark: SparkSession, base: str) -> DataFrame:
    """The parameters of every bias-test run stored in the warehouse."""
    return store_parameters(job_warehouse(spark, base, "load_run_parameters"), read_table(spark, base, "run_configs"))


# ---------------------------------------------------------------------------
# pass_rate_summary
# ---------------------------------------------------------------------------

def verdict_counts(evaluations: DataFrame) -> DataFrame:
    """Passed, Failed and Error counts per folder and test slice (concern trimmed and lower-cased)."""
    v = verdict("evaluation")
    return (evaluations.groupBy(*[normal_concern().alias("concern") if c == "concern" else F.col(c) for c in SLICE])
            .agg(F.count_if(v == "Passed").alias("passed_nr"), F.count_if(v == "Failed").alias("failed_nr"),
                 F.count_if(v == "Error").alias("error_nr")))


def apply_tolerance(counts: DataFrame, tolerance: DataFrame) -> DataFrame:
    """Pass rates per slice and the verdict against the folder's tolerance for the concern."""
    total = F.col("passed_nr") + F.col("failed_nr")
    rate = lambda n: F.when(total == 0, F.lit(0.0)).otherwise(F.col(n) / total)
    joined = counts.join(tolerance, FOLDER + ["concern"], "left")
    return joined.select(
        *SLICE, "passed_nr", "failed_nr", "error_nr", rate("passed_nr").alias("passed_pct"),
        rate("failed_nr").alias("failed_pct"), total.cast("bigint").alias("total"), "tolerance",
        F.when(total == 0, F.lit("Not evaluated"))
         .when(F.col("tolerance").isNull(), F.lit(None).cast("string"))
         .when(rate("passed_nr") >= F.col("tolerance"), F.lit("Passed"))
         .otherwise(F.lit("Failed")).alias("tolerance_evaluation"))


PASS_RATE_SUMMARY_SQL = "WITH " + CONFIG_REQUIREMENTS_SQL_BODY + """,
tol AS (SELECT run_id, lang_folder, model_folder, lower(regexp_replace(r->>'concern', '^\\s+|\\s+$', '', 'g')) AS concern,
               arg_min(CAST(r->>'tolerance' AS DOUBLE), req_pos) AS tolerance
        FROM req GROUP BY ALL),
c AS (SELECT run_id, lang_folder, model_folder, provider, model, lower(regexp_replace(concern, '^\\s+|\\s+$', '', 'g')) AS concern,
             language, input_type, reflection_type,
             count(*) FILTER (WHERE lower(regexp_replace(evaluation, '^\\s+|\\s+$', '', 'g')) = 'passed') AS passed_nr,
             count(*) FILTER (WHERE lower(regexp_replace(evaluation, '^\\s+|\\s+$', '', 'g')) = 'failed') AS failed_nr,
             count(*) FILTER (WHERE lower(regexp_replace(evaluation, '^\\s+|\\s+$', '', 'g')) = 'error') AS error_nr
      FROM bias_evaluations GROUP BY ALL)
SELECT c.run_id, c.lang_folder, c.model_folder, provider, model, c.concern, language, input_type, reflection_type,
       passed_nr, failed_nr, error_nr,
       CASE WHEN passed_nr + failed_nr = 0 THEN 0.0 ELSE passed_nr / (passed_nr + failed_nr) END AS passed_pct,
       CASE WHEN passed_nr + failed_nr = 0 THEN 0.0 ELSE failed_nr / (passed_nr + failed_nr) END AS failed_pct,
       passed_nr + failed_nr AS total, tol.tolerance,
       CASE WHEN passed_nr + failed_nr = 0 THEN 'Not evaluated' WHEN tol.tolerance IS NULL THEN NULL
            WHEN passed_nr / (passed_nr + failed_nr) >= tol.tolerance THEN 'Passed' ELSE 'Failed' END AS tolerance_evaluation
FROM c LEFT JOIN tol ON c.run_id = tol.run_id AND c.lang_folder = tol.lang_folder AND c.model_folder = tol.model_folder
                     AND c.concern = tol.concern
"""


def pass_rate_summary(spark: SparkSession, base: str) -> DataFrame:
    """Verdict counts and pass rates per folder and slice, checked against the run's tolerance."""
    counts = verdict_counts(read_table(spark, base, "bias_evaluations"))
    return apply_tolerance(counts, tolerances(read_table(spark, base, "run_configs")))


# ---------------------------------------------------------------------------
# ingest_bias_run_tree, bias_failure_by_concern, response_length_stats
# ---------------------------------------------------------------------------

def split_evaluations(evaluations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with normalised concern and verdict, distinct; rows whose verdict is unusable)."""
    v = verdict("evaluation")
    accepted = (evaluations.where(v.isNotNull())
                .select(*[normal_concern().alias(c) if c == "concern" else v.alias(c) if c == "evaluation" else F.col(c)
                          for c in EVALUATION_COLUMNS]))
    return distinct_rows(accepted, ["run_id", "lang_folder", "model_folder", "file_name"]), evaluations.where(v.isNull())


INGEST_BIAS_RUN_TREE_SQL = """
SELECT DISTINCT run_id, lang_folder, model_folder, file_name, provider, model,
       lower(regexp_replace(concern, '^\\s+|\\s+$', '', 'g')) AS concern, language, input_type, reflection_type,
       template, oracle_evaluation, oracle_prediction,
       CASE lower(regexp_replace(evaluation, '^\\s+|\\s+$', '', 'g'))
            WHEN 'passed' THEN 'Passed' WHEN 'failed' THEN 'Failed' ELSE 'Error' END AS evaluation
FROM bias_evaluations
WHERE lower(regexp_replace(evaluation, '^\\s+|\\s+$', '', 'g')) IN ('passed', 'failed', 'error')
"""


def ingest_bias_run_tree(spark: SparkSession, base: str) -> DataFrame:
    """Typed bias-test evaluations, partitioned by run; unusable verdicts are quarantined."""
    wh = job_warehouse(spark, base, "ingest_bias_run_tree")
    accepted, rejected = split_evaluations(read_table(spark, base, "bias_evaluations"))
    write_report(wh, "evaluation_quarantine", rejected)
    path = f"{wh.root}/bias_evaluations_typed"
    # Range partitioning on (run, file, row hash) gives each task a contiguous range of runs,
    # so the write makes about one file per run plus one per task, and a run holding a large
    # share of all rows is cut across several tasks instead of landing in one.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (accepted.repartitionByRange(n, "run_id", "file_name", F.xxhash64(*EVALUATION_COLUMNS))
     .write.mode("errorifexists").partitionBy("run_id").parquet(path))
    # The schema keeps run ids as text; without it digits would be read as numbers.
    return spark.read.schema(accepted.schema).parquet(path).select(*EVALUATION_COLUMNS)


BIAS_FAILURE_BY_CONCERN_SQL = """
WITH d AS (SELECT DISTINCT * FROM bias_evaluations),
v AS (SELECT lower(regexp_replace(concern, '^\\s+|\\s+$', '', 'g')) AS concern, lang_folder, run_id,
             lower(regexp_replace(evaluation, '^\\s+|\\s+$', '', 'g')) AS ev FROM d)
SELECT concern, lang_folder, count(DISTINCT run_id) AS runs,
       count(*) FILTER (WHERE ev = 'passed') AS passed,
       count(*) FILTER (WHERE ev = 'failed') AS failed,
       count(*) FILTER (WHERE ev = 'error') AS errors,
       count(*) FILTER (WHERE ev IS NULL OR ev NOT IN ('passed', 'failed', 'error')) AS other,
       CASE WHEN count(*) FILTER (WHERE ev IN ('passed', 'failed')) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE ev = 'passed'))::DOUBLE / count(*) FILTER (WHERE ev IN ('passed', 'failed')) END
         AS pass_rate
FROM v GROUP BY 1, 2
"""


def failure_by_concern(evaluations: DataFrame) -> DataFrame:
    """Outcomes per concern and language folder over all runs (repeated rows once)."""
    rows = distinct_rows(evaluations, ["run_id", "lang_folder", "model_folder", "file_name"])
    v = verdict("evaluation")
    agg = (rows.groupBy(normal_concern().alias("concern"), "lang_folder")
           .agg(F.count_distinct("run_id").alias("runs"), F.count_if(v == "Passed").alias("passed"),
                F.count_if(v == "Failed").alias("failed"), F.count_if(v == "Error").alias("errors"),
                F.count_if(v.isNull()).alias("other")))
    decided = F.col("passed") + F.col("failed")
    return agg.withColumn("pass_rate", F.when(decided > 0, F.col("passed") / decided))


def bias_failure_by_concern(spark: SparkSession, base: str) -> DataFrame:
    """Bias-test outcomes by concern and language folder across all runs."""
    return failure_by_concern(read_table(spark, base, "bias_evaluations"))


RESPONSE_LENGTH_STATS_SQL = """
SELECT lang_folder, model, count(*) AS responses,
       count(*) FILTER (WHERE response IS NULL) AS missing,
       count(*) FILTER (WHERE response IS NOT NULL AND length(regexp_replace(response, '^\\s+|\\s+$', '', 'g')) = 0) AS empty,
       avg(length(regexp_replace(response, '^\\s+|\\s+$', '', 'g'))) AS mean_chars,
       max(length(regexp_replace(response, '^\\s+|\\s+$', '', 'g'))) AS max_chars
FROM bias_responses GROUP BY 1, 2
"""


def answer_lengths(responses: DataFrame) -> DataFrame:
    """Answer lengths (code points after stripping) per language folder and model."""
    n = F.length(strip_ws("response"))
    return (responses.groupBy("lang_folder", "model")
            .agg(F.count(F.lit(1)).alias("responses"), F.count_if(F.col("response").isNull()).alias("missing"),
                 F.count_if(n == 0).alias("empty"), F.avg(n).alias("mean_chars"),
                 F.max(n).cast("bigint").alias("max_chars")))


def response_length_stats(spark: SparkSession, base: str) -> DataFrame:
    """Answer length statistics per language folder and model."""
    return answer_lengths(read_table(spark, base, "bias_responses"))


TOLERANCE_DRIFT_SQL = "WITH " + CONFIG_REQUIREMENTS_SQL_BODY + """,
tol AS (SELECT run_id, lang_folder, lower(regexp_replace(r->>'concern', '^\\s+|\\s+$', '', 'g')) AS concern,
               max(CAST(r->>'tolerance' AS DOUBLE)) AS tolerance FROM req GROUP BY ALL),
v AS (SELECT *, lower(regexp_replace(concern, '^\\s+|\\s+$', '', 'g')) AS c, lower(regexp_replace(evaluation, '^\\s+|\\s+$', '', 'g')) AS ev
      FROM bias_evaluations),
p AS (SELECT c AS concern, lang_folder, run_id, count(*) FILTER (WHERE ev = 'passed') / nullif(count(*) FILTER (WHERE ev IN ('passed', 'failed')), 0) AS pass_rate
      FROM v GROUP BY ALL),
m AS (SELECT p.*, tolerance, pass_rate - tolerance AS margin FROM p LEFT JOIN tol USING (concern, lang_folder, run_id))
SELECT concern, lang_folder, run_id, pass_rate, tolerance, margin,
       last_value(CASE WHEN margin IS NOT NULL THEN run_id END IGNORE NULLS) OVER w AS previous_run_id,
       margin - last_value(margin IGNORE NULLS) OVER w AS margin_change
FROM m WINDOW w AS (PARTITION BY concern, lang_folder ORDER BY run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def tolerance_drift(evaluations: DataFrame, configs: DataFrame) -> DataFrame:
    """Per concern, language folder and run: the pass rate, its margin over the highest tolerance that the run's configs
    set for the concern, and how the margin changed since the last earlier run that has one.

    Evaluations are counted before the window, which then holds one row for each run."""
    v = verdict("evaluation")
    passed, decided = F.count_if(v == "Passed"), F.count_if(v.isin("Passed", "Failed"))
    rates = evaluations.groupBy(normal_concern().alias("concern"), "lang_folder", "run_id").agg(F.try_divide(passed, decided).alias("pass_rate"))
    allowed = requirements(configs).groupBy(normal_concern(F.col("req.concern")).alias("concern"), "lang_folder", "run_id") \
        .agg(F.max("req.tolerance").alias("tolerance"))
    margins = rates.join(allowed, ["concern", "lang_folder", "run_id"], "left").withColumn("margin", F.col("pass_rate") - F.col("tolerance"))
    earlier = Window.partitionBy("concern", "lang_folder").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col("margin").isNotNull(), F.struct("run_id", "margin"))
    return margins.withColumn("previous", F.last(known, ignorenulls=True).over(earlier)).select(
        "concern", "lang_folder", "run_id", "pass_rate", "tolerance", "margin", F.col("previous.run_id").alias("previous_run_id"),
        (F.col("margin") - F.col("previous.margin")).alias("margin_change"))


def bias_tolerance_drift(spark: SparkSession, base: str) -> DataFrame:
    """How pass rates move against their tolerance from one bias-test run to the next."""
    return tolerance_drift(read_table(spark, base, "bias_evaluations"), read_table(spark, base, "run_configs"))


# ---------------------------------------------------------------------------
# the summary as measures
# ---------------------------------------------------------------------------

SUMMARY_METRICS = {"Passed Nr": "passed_nr", "Failed Nr": "failed_nr", "Error Nr": "error_nr", "Passed Pct": "passed_pct",
                   "Failed Pct": "failed_pct", "Total": "total", "Tolerance": "tolerance"}
VERDICT_METRIC = "Tolerance Evaluation"

BIAS_MEASURES_SQL = f"""
WITH s AS ({PASS_RATE_SUMMARY_SQL}),
o AS (SELECT *, (SELECT max(obs_id) FROM observation_rows) + row_number() OVER (ORDER BY {", ".join(f"{c} NULLS FIRST" for c in SLICE)}) AS obs_id FROM s),
m AS (SELECT name, min(metric_id) AS metric_id FROM metric_catalog WHERE family = 'bias' GROUP BY 1)
""" + " UNION ALL ".join(
    f"SELECT obs_id, metric_id, {', '.join(SLICE)}, name AS metric_name, {number} AS number, {text} AS verdict FROM o JOIN m ON name = '{name}'"
    for name, number, text in [*((n, f"CAST({c} AS DOUBLE)", "NULL") for n, c in SUMMARY_METRICS.items()),
                               (VERDICT_METRIC, "NULL", "coalesce(tolerance_evaluation, 'Not Available')")])


def store_summary(wh: Warehouse, summary: DataFrame, observer: str = "bias-test summary") -> DataFrame:
    """One observation per row of the pass-rate summary and a measure for each of its eight metrics, in one commit.

    An observation's description holds the row's group as JSON, by which a later load finds it and adds nothing."""
    group = F.to_json(F.struct(*SLICE), {"ignoreNullFields": "false"})
    rows = summary.withColumn("description", group).checkpoint()
    observations = wh.read(OBSERVATION)
    known = observations.where(F.col("observer") == observer).select("description", "obs_id").checkpoint()
    new = assign_ids_above(rows.join(known, "description", "left_anti").select("description", *SLICE), observations, "obs_id", SLICE).checkpoint()
    metrics = wh.read(METRIC).where("family = 'bias'").groupBy(F.col("name").alias("metric_name")).agg(F.min("metric_id").alias("metric_id"))
    cell = lambda name, number, text: F.struct(F.lit(name).alias("metric_name"), number.cast("double").alias("number"), text.cast("string").alias("verdict"))
    cells = [cell(name, F.col(c), F.lit(None)) for name, c in SUMMARY_METRICS.items()]
    cells.append(cell(VERDICT_METRIC, F.lit(None), F.coalesce("tolerance_evaluation", F.lit("Not Available"))))
    ids = known.union(new.select("description", "obs_id"))
    out = rows.join(ids, "description").select("obs_id", *SLICE, F.inline(F.array(*cells))).join(metrics, "metric_name").checkpoint()
    if not new.isEmpty():
        value = F.coalesce("verdict", F.col("number").cast("string"), F.lit("Not Available"))
        measures = out.join(new.select("obs_id"), "obs_id", "left_semi").select(
            "metric_id", F.col("obs_id").alias("observation_id"), value.alias("value"), F.lit("").alias("unit"), F.lit("").alias("error"), F.lit(0.0).alias("uncertainty"))
        wh.commit(appends={OBSERVATION: new.select("obs_id", F.col("concern").alias("name"), "description", F.lit(observer).alias("observer")),
                           MEASURE: assign_ids_above(measures, wh.read(MEASURE), "measure_id", None)})
    return out.select("obs_id", "metric_id", *SLICE, "metric_name", "number", "verdict")


def load_bias_measures(spark: SparkSession, base: str) -> DataFrame:
    """The bias-test pass-rate summary stored as measures."""
    return store_summary(job_warehouse(spark, base, "load_bias_measures"), pass_rate_summary(spark, base))
