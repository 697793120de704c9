"""Language-exam leaderboards: wide exports (one row per model per export file, 30 score
columns ``<level>_<part>``) mapped, cleaned, paired with tools and melted into measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorehouse.functions.numbers import decimal_or_null, int_or_null
from scorehouse.functions.text import fill_missing, strip_ws, title_case
from scorehouse.operators.checks import fail_if
from scorehouse.operators.mapping import map_columns as apply_mapping
from scorehouse.operators.mapping import normalize_headers, pick_column
from scorehouse.operators.merge import upsert
from scorehouse.operators.ordinals import assign_ids_above, with_ordinal
from scorehouse.operators.reshape import melt
from scorehouse.plans.common import job_warehouse, write_report
from scorehouse.schema import ELEMENT, METRIC, TOOL
from scorehouse.session import shared_dir
from scorehouse.sources.tables import read_table
from scorehouse.sources.warehouse import Warehouse

LEVELS = ["a1", "a2", "b1", "b2", "c1", "c2"]
PARTS = ["grammar", "lc", "rc", "vocab", "total"]
SCORE_COLUMNS = [f"{lvl}_{part}" for lvl in LEVELS for part in PARTS]
TOTAL_COLUMNS = [f"{lvl}_total" for lvl in LEVELS]
ROW_COLUMNS = ["export_id", "row_no", "llm", "size", "family", "closed_open"]
LEADERBOARD_COLUMNS = ROW_COLUMNS + SCORE_COLUMNS

# Rows by position, equal positions by their columns, in SQL.
FIRST_ROW_SQL = "row_no, " + ", ".join(f"{c} NULLS FIRST" for c in LEADERBOARD_COLUMNS)
LAST_ROW_SQL = "row_no DESC, " + ", ".join(f"{c} DESC NULLS LAST" for c in LEADERBOARD_COLUMNS)


def leaderboard(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "leaderboard_rows")


def score_columns(df: DataFrame) -> list[str]:
    """All columns of a leaderboard table that do not describe the row itself."""
    return [c for c in df.columns if c not in ROW_COLUMNS]


def first_rows(keyed: DataFrame, keys: list[str], order: str = "row_no", last: bool = False) -> DataFrame:
    """One row per key: the lowest ``order``, or with ``last`` the highest. Differing rows that tie are compared
    column by column in table order, text by code point and NULL lowest, so identical copies collapse."""
    values = [F.col(f"`{c}`") for c in keyed.columns if c not in keys]
    row = F.struct(F.col(order).alias("order"), F.struct(*values).alias("row"))
    return keyed.groupBy(*keys).agg((F.max if last else F.min)(row).alias("_r")).select(*keys, "_r.row.*")


# ---------------------------------------------------------------------------
# mapping and cleaning
# ---------------------------------------------------------------------------

# Leaderboard rows onto tool-like columns: copies, constants, transforms, casts, an expression.
TOOL_LIKE_SPEC = {
    "name": {"from": "llm", "transform": "strip|title"},
    "family": {"from": "family", "transform": "lower"},
    "size_b": {"from": "size", "as_type": "float"},
    "licensing": {"from": "closed_open", "transform": "strip"},
    "source": {"const": "leaderboard"},
    "label": {"expr": "family || '/' || regexp_replace(llm, '(?U)^\\\\s+|\\\\s+$', '')"},
}


def map_columns(spark: SparkSession, base: str) -> DataFrame:
    """Leaderboard rows mapped onto tool-like columns by a fixed spec."""
    return apply_mapping(leaderboard(spark, base), TOOL_LIKE_SPEC)


def normalize_display_headers(display: DataFrame) -> DataFrame:
    """Rows under normalised column names (see ``normalize_header``)."""
    return normalize_headers(display)


MODEL_ALIASES = ["model_name", "model", "llm", "name"]
PICK_TABLES = ["leaderboard_rows", "bias_evaluations", "long_results", "rag_results"]


# The picks the alias rule makes for the four tables' schemas.
PICK_COLUMNS_SQL = """
SELECT 'leaderboard_rows' AS table_name, 'llm' AS picked, count(llm) AS non_null FROM leaderboard_rows
UNION ALL SELECT 'bias_evaluations', 'model', count(model) FROM bias_evaluations
UNION ALL SELECT 'long_results', 'model_name', count(model_name) FROM long_results
UNION ALL SELECT 'rag_results', NULL, 0 FROM (SELECT 1)
"""


def pick_columns(spark: SparkSession, base: str, aliases: list[str] = MODEL_ALIASES) -> DataFrame:
    """Per table, the first model-name alias that is a column and how many rows fill it."""
    parts = []
    for t in PICK_TABLES:
        df = read_table(spark, base, t)
        picked = pick_column(df.columns, aliases)
        count = F.count(F.col(picked)) if picked else F.lit(0)
        parts.append(df.agg(count.cast("bigint").alias("non_null"))
                     .select(F.lit(t).alias("table_name"), F.lit(picked).cast("string").alias("picked"), "non_null"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def title_case_names(spark: SparkSession, base: str) -> DataFrame:
    """Tool names stripped and title-cased after every non-letter."""
    return read_table(spark, base, TOOL).select("tool_id", "name", title_case(strip_ws("name")).alias("clean"))


CAST_SCORES_SQL = """
SELECT export_id, row_no,
  CASE WHEN regexp_matches(regexp_replace(size, '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+$')
       THEN TRY_CAST(regexp_replace(size, '^\\s+|\\s+$', '', 'g') AS BIGINT) END AS size_int,
  CASE WHEN regexp_matches(regexp_replace(a1_total, '^\\s+|\\s+$', '', 'g'), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
       THEN CAST(regexp_replace(a1_total, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS a1_total_num,
  CASE WHEN regexp_matches(regexp_replace(c2_total, '^\\s+|\\s+$', '', 'g'), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
       THEN CAST(regexp_replace(c2_total, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS c2_total_num
FROM leaderboard_rows
"""


def cast_scores(spark: SparkSession, base: str) -> DataFrame:
    """Size and two totals cast to numbers; unparsable text becomes NULL."""
    return leaderboard(spark, base).select("export_id", "row_no", int_or_null("size").alias("size_int"),
                                           decimal_or_null("a1_total").alias("a1_total_num"),
                                           decimal_or_null("c2_total").alias("c2_total_num"))


DEDUPE_KEEP_LAST_SQL = f"""
SELECT export_id, llm_key, row_no, llm, size, family, closed_open, a1_total, c2_total FROM (
  SELECT *, regexp_replace(llm, '^\\s+|\\s+$', '', 'g') AS llm_key,
         row_number() OVER (PARTITION BY export_id, regexp_replace(llm, '^\\s+|\\s+$', '', 'g') ORDER BY {LAST_ROW_SQL}) AS rn
  FROM leaderboard_rows) WHERE rn = 1
"""


def dedupe_keep_last(spark: SparkSession, base: str) -> DataFrame:
    """The last row per export and stripped model name."""
    last = first_rows(leaderboard(spark, base).withColumn("llm_key", strip_ws("llm")), ["export_id", "llm_key"], last=True)
    return last.select("export_id", "llm_key", "row_no", "llm", "size", "family", "closed_open", "a1_total", "c2_total")


def preview_rows(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of every export with the table's column names.

    The ``row_no < n`` filter is pushed into the Parquet scan.
    """
    lb = leaderboard(spark, base)
    cols = F.array(*[F.lit(c) for c in lb.columns])
    first = first_rows(lb.where(F.col("row_no") < n).withColumn("_no", F.col("row_no")), ["export_id", "_no"])
    return first.select("export_id", "row_no", "llm", "a1_total", cols.alias("columns"))


# ---------------------------------------------------------------------------
# pairing tools with result rows
# ---------------------------------------------------------------------------

KEY_CANDIDATES = ["tool", "tool_name", "model", "model_name", "name", "llm", "llm_name"]


def detect_key(rows: DataFrame, tools: DataFrame, candidates: list[str] = KEY_CANDIDATES) -> DataFrame:
    """The first candidate column (matched case-insensitively) in which at least
    ``max(1, distinct tool names // 2)`` rows name a known tool: one row
    ``key_column, matched_rows, threshold``."""
    spark = rows.sparkSession
    lower = {c.lower(): c for c in reversed(rows.columns)}
    present = [(i, lower[c.lower()]) for i, c in enumerate(candidates) if c.lower() in lower]
    known = tools.select(strip_ws("name").alias("known")).where(F.col("known").isNotNull()).distinct()
    threshold = known.agg(F.greatest(F.lit(1), F.floor(F.count(F.lit(1)) / 2)).cast("bigint")).scalar()
    if present:
        cells = melt(rows.select(*[F.col(f"`{c}`").cast("string").alias(f"k{i}") for i, c in present]), [],
                     [f"k{i}" for i, _ in present], "cand", "cell")
        hits = (cells.withColumn("known", strip_ws("cell")).join(known, "known", "left_semi")
                .groupBy("cand").agg(F.count(F.lit(1)).alias("matched_rows")))
        order = spark.createDataFrame([(f"k{i}", i, c) for i, c in present], "cand string, ord int, key_column string")
        chosen = (order.join(hits, "cand").where(F.col("matched_rows") >= threshold)
                  .agg(F.min_by(F.struct("key_column", "matched_rows"), F.col("ord")).alias("c")))
    else:
        chosen = spark.range(1).select(F.lit(None).cast("struct<key_column:string,matched_rows:bigint>").alias("c"))
    return chosen.select(F.col("c.key_column").alias("key_column"),
                         F.coalesce(F.col("c.matched_rows"), F.lit(0)).cast("bigint").alias("matched_rows"),
                         threshold.alias("threshold"))


# Of the candidate names only llm is a leaderboard column.
DETECT_KEY_COLUMN_SQL = """
WITH known AS (SELECT DISTINCT regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS k FROM tool_rows),
th AS (SELECT greatest(1, count(*) // 2) AS threshold FROM known),
m AS (SELECT count(*) AS n FROM leaderboard_rows WHERE regexp_replace(llm, '^\\s+|\\s+$', '', 'g') IN (SELECT k FROM known))
SELECT CASE WHEN n >= threshold THEN 'llm' END AS key_column, CASE WHEN n >= threshold THEN n ELSE 0 END AS matched_rows,
       threshold
FROM m, th
"""


def detect_key_column(spark: SparkSession, base: str) -> DataFrame:
    """Which leaderboard column holds tool names."""
    return detect_key(leaderboard(spark, base), read_table(spark, base, TOOL))


PAIR_BY_NAME_SQL = """
WITH f AS (SELECT export_id, regexp_replace(llm, '^\\s+|\\s+$', '', 'g') AS k, min(row_no) AS row_no
           FROM leaderboard_rows GROUP BY 1, 2)
SELECT f.export_id, t.tool_id, f.row_no FROM f JOIN tool_rows t ON regexp_replace(t.name, '^\\s+|\\s+$', '', 'g') = f.k
"""


def first_rows_by_name(rows: DataFrame) -> DataFrame:
    """Per export and stripped model name, the first row (lowest row_no): ``export_id, llm_key, row_no``."""
    return rows.groupBy("export_id", strip_ws("llm").alias("llm_key")).agg(F.min("row_no").alias("row_no"))


def pair_tools_by_name(rows: DataFrame, tools: DataFrame) -> DataFrame:
    t = tools.select("tool_id", strip_ws("name").alias("llm_key"))
    return first_rows_by_name(rows).join(t, "llm_key").select("export_id", "tool_id", "row_no")


def pair_by_name(spark: SparkSession, base: str) -> DataFrame:
    """Each tool paired with the first row of each export whose stripped model name equals its name."""
    return pair_tools_by_name(leaderboard(spark, base), read_table(spark, base, TOOL))


def pair_with_fallback(spark: SparkSession, base: str) -> DataFrame:
    """Tools paired with result rows by name; a tool without a name match in an export takes the
    row at the position of its first observation (observations numbered from 0 in id order).

    Returns ``export_id, tool_id, row_no, method`` ('by_name' or 'by_position'). Observations whose
    tool got no row in some export are written to the run's report.
    """
    paired, unmatched = pair_or_place(leaderboard(spark, base), read_table(spark, base, TOOL),
                                      read_table(spark, base, "observation_rows"))
    write_report(job_warehouse(spark, base, "pair_with_fallback"), "unmatched_observations", unmatched)
    return paired


def pair_or_place(rows: DataFrame, tools: DataFrame, observations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pairs by name or else by position, observations with ``exports_without_row``: in how many
    exports their tool has neither).

    Very many tools may share a name, each paired with the same rows. So whether and how often an export names a
    tool is looked up by name; the pairs themselves are only returned, never sorted or grouped."""
    by_name = pair_tools_by_name(rows, tools).withColumn("method", F.lit("by_name"))
    named = tools.select("tool_id", strip_ws("name").alias("llm_key")).where("tool_id is not null and llm_key is not null").distinct()
    in_export = first_rows_by_name(rows).select("export_id", "llm_key")

    obs = observations.select("obs_id", "tool_id")
    positions = with_ordinal(obs, ["obs_id"], name="pos", start=0)
    first_pos = positions.where(F.col("tool_id").isNotNull()).groupBy("tool_id").agg(F.min("pos").alias("row_no"))
    row_at = rows.select("export_id", "row_no").distinct()
    placed = first_pos.join(row_at, "row_no").select("export_id", "tool_id", "row_no")
    has_name = placed.join(named, "tool_id").join(in_export, ["export_id", "llm_key"], "left_semi")
    fallback = (placed.join(has_name.select("export_id", "tool_id"), ["export_id", "tool_id"], "left_anti")
                .withColumn("method", F.lit("by_position")))

    # Tools with the same names are found in the same exports.
    names = named.groupBy("tool_id").agg(F.sort_array(F.collect_set("llm_key")).alias("names"))
    found = (names.select("names").distinct().withColumn("llm_key", F.explode("names")).join(in_export, "llm_key")
             .groupBy("names").agg(F.count_distinct("export_id").alias("by_name")))
    found = names.join(found, "names").select("tool_id", "by_name")
    exports = rows.agg(F.count_distinct("export_id")).scalar()
    without = exports - F.coalesce("by_name", F.lit(0)) - F.coalesce("by_position", F.lit(0))
    unmatched = (obs.join(found, "tool_id", "left")
                 .join(fallback.groupBy("tool_id").agg(F.count("export_id").alias("by_position")), "tool_id", "left")
                 .withColumn("exports_without_row", without).where("exports_without_row > 0").drop("by_name", "by_position"))
    return by_name.unionByName(fallback), unmatched


MATCH_CATALOG_SQL = ("SELECT metric_id, name, family, name IN ("
                     + ", ".join(f"'{c}'" for c in LEADERBOARD_COLUMNS) + ") AS present FROM metric_catalog")

PREVIEW_ROWS_SQL = ("SELECT export_id, row_no, llm, a1_total, [" + ", ".join(f"'{c}'" for c in LEADERBOARD_COLUMNS)
                    + "] AS columns FROM leaderboard_rows WHERE row_no < 5"
                    + f" QUALIFY row_number() OVER (PARTITION BY export_id, row_no ORDER BY {FIRST_ROW_SQL}) = 1")


def match_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Catalog metrics split into those that are leaderboard columns and those that are not."""
    cols = leaderboard(spark, base).columns
    return read_table(spark, base, METRIC).select("metric_id", "name", "family",
                                                  F.col("name").isin(cols).alias("present"))


# ---------------------------------------------------------------------------
# melting into measures
# ---------------------------------------------------------------------------

def leaderboard_metrics(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("family") == "leaderboard").select("metric_id", "name", F.col("description").alias("unit"))


def melt_paired(rows: DataFrame, tools: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(measures, result rows with no tool, catalog metrics with no column).

    Per export each stripped model name takes its first row (identical re-loaded exports
    collapse); it pairs with the tool of that name (lowest tool_id). Each paired row gives
    one measure per leaderboard metric that is a column: the stripped cell, or
    'Not Available' when it is NULL or empty; unit is the metric's description.
    """
    cols = score_columns(rows)
    first = first_rows(rows.withColumn("llm_key", strip_ws("llm")), ["export_id", "llm_key"])
    first_no = first.select("export_id", "llm_key", "row_no")
    tool_ids = tools.groupBy(strip_ws("name").alias("llm_key")).agg(F.min("tool_id").alias("tool_id"))
    paired = first.join(tool_ids, "llm_key")
    unpaired = first_no.join(tool_ids, "llm_key", "left_anti").select("export_id", "row_no", "llm_key")
    metrics = leaderboard_metrics(catalog).distinct()
    missing = metrics.where(~F.col("name").isin(cols))
    cleaned = paired.select("export_id", "tool_id", *[fill_missing(c).alias(c) for c in cols])
    measures = (melt(cleaned, ["export_id", "tool_id"], cols, "name", "value").join(metrics, "name")
                .select("export_id", "tool_id", "metric_id", "value", "unit"))
    return measures, unpaired, missing


BUILD_MEASURES_SQL = f"""
WITH k AS (SELECT *, regexp_replace(llm, '^\\s+|\\s+$', '', 'g') AS llm_key FROM leaderboard_rows),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY export_id, llm_key ORDER BY {FIRST_ROW_SQL}) AS rn FROM k) WHERE rn = 1),
t AS (SELECT regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS llm_key, min(tool_id) AS tool_id FROM tool_rows GROUP BY 1),
p AS (SELECT f.*, t.tool_id FROM f JOIN t USING (llm_key)),
u AS (SELECT * FROM p UNPIVOT INCLUDE NULLS (cell FOR name IN (a1_grammar, a1_lc, a1_rc, a1_vocab, a1_total, a2_grammar, a2_lc, a2_rc, a2_vocab, a2_total,
      b1_grammar, b1_lc, b1_rc, b1_vocab, b1_total, b2_grammar, b2_lc, b2_rc, b2_vocab, b2_total,
      c1_grammar, c1_lc, c1_rc, c1_vocab, c1_total, c2_grammar, c2_lc, c2_rc, c2_vocab, c2_total)))
SELECT u.export_id, u.tool_id, mc.metric_id,
       CASE WHEN cell IS NULL OR regexp_replace(cell, '^\\s+|\\s+$', '', 'g') = '' THEN 'Not Available'
            ELSE regexp_replace(cell, '^\\s+|\\s+$', '', 'g') END AS value,
       mc.description AS unit
FROM u JOIN metric_catalog mc ON mc.name = u.name AND mc.family = 'leaderboard'
"""


def load_paired_measures(wh: Warehouse, rows: DataFrame, tools: DataFrame, catalog: DataFrame) -> DataFrame:
    """Append the measures of all exports that the warehouse does not hold yet; returns all it holds.

    An append counts only as a whole, so a rerun after a stop adds just the missing exports. Unpaired
    rows and catalog metrics without a column are reported.
    """
    measures, unpaired, missing = melt_paired(rows, tools, catalog)
    write_report(wh, "unpaired_rows", unpaired)
    write_report(wh, "metrics_without_column", missing)
    wh.schemas.setdefault("leaderboard_measures", measures.schema)
    loaded = wh.read("leaderboard_measures").select("export_id").distinct()
    wh.append("leaderboard_measures", measures.join(loaded, "export_id", "left_anti"))
    return wh.read("leaderboard_measures")


def build_measures(spark: SparkSession, base: str) -> DataFrame:
    """Leaderboard rows paired with tools by name and melted into measures."""
    return load_paired_measures(job_warehouse(spark, base, "build_measures"), leaderboard(spark, base),
                                read_table(spark, base, TOOL), read_table(spark, base, METRIC))


def batch_measures(rows: DataFrame, catalog: DataFrame, skip_missing: bool = True) -> tuple[DataFrame, DataFrame]:
    """(one row per leaderboard row and selected metric with a column, metrics without a column).

    Values are the stripped cell read as a dot-decimal number, else NULL. Without
    ``skip_missing`` a selected metric with no column fails the job.
    """
    cols = score_columns(rows)
    metrics = leaderboard_metrics(catalog)
    missing = metrics.where(~F.col("name").isin(cols))
    out = (melt(rows, ["export_id", "row_no", "llm"], cols, "name", "cell").join(metrics.select("metric_id", "name"), "name")
           .select("export_id", "row_no", "llm", "metric_id", decimal_or_null("cell").alias("value")))
    if not skip_missing:
        out = fail_if(out, missing.agg(F.count(F.lit(1))).scalar() > 0, "a selected metric has no column")
    return out, missing


LOAD_MEASURES_BATCH_SQL = """
WITH u AS (SELECT * FROM leaderboard_rows UNPIVOT INCLUDE NULLS (cell FOR name IN (a1_grammar, a1_lc, a1_rc, a1_vocab, a1_total, a2_grammar, a2_lc, a2_rc, a2_vocab, a2_total,
      b1_grammar, b1_lc, b1_rc, b1_vocab, b1_total, b2_grammar, b2_lc, b2_rc, b2_vocab, b2_total,
      c1_grammar, c1_lc, c1_rc, c1_vocab, c1_total, c2_grammar, c2_lc, c2_rc, c2_vocab, c2_total)))
SELECT u.export_id, u.row_no, u.llm, mc.metric_id,
       CASE WHEN regexp_matches(regexp_replace(cell, '^\\s+|\\s+$', '', 'g'), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
            THEN CAST(regexp_replace(cell, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS value
FROM u JOIN metric_catalog mc ON mc.name = u.name AND mc.family = 'leaderboard'
"""


def load_measures_batch(spark: SparkSession, base: str, skip_missing: bool = True) -> DataFrame:
    """Every leaderboard row for every leaderboard metric, as one write of the whole batch."""
    wh = job_warehouse(spark, base, "load_measures_batch")
    out, missing = batch_measures(leaderboard(spark, base), read_table(spark, base, METRIC), skip_missing)
    write_report(wh, "skipped_metrics", missing)
    return wh.overwrite("batch_measures", out)


# ---------------------------------------------------------------------------
# reports over exports
# ---------------------------------------------------------------------------

def model_ranking(rows: DataFrame) -> DataFrame:
    """Per stripped model name: exports it appears in, mean of each level total over its first
    row per export, the mean of those means, and a dense rank by it (NULL last)."""
    first = first_rows(rows.withColumn("model", strip_ws("llm")), ["export_id", "model"])
    means = [F.avg(decimal_or_null(c)).alias(f"mean_{c.split('_')[0]}") for c in TOTAL_COLUMNS]
    per_model = first.groupBy("model").agg(F.count(F.lit(1)).alias("exports"), *means)
    levels = F.array_compact(F.array(*[F.col(f"mean_{lvl}") for lvl in LEVELS]))
    overall = F.when(F.size(levels) > 0, F.aggregate(levels, F.lit(0.0), lambda a, x: a + x) / F.size(levels))
    # Frozen before ranking: averages computed twice may differ in their last bits and then not join. Nor may
    # such bits part equal models.
    shared_dir(rows.sparkSession)
    per_model = per_model.withColumn("overall", overall).withColumn("_level", F.round("overall", 9)).checkpoint()
    ranks = with_ordinal(per_model.select("_level").distinct(), [F.col("_level").desc_nulls_last()], name="rank")
    return per_model.join(ranks, per_model["_level"].eqNullSafe(ranks["_level"])).select(
        "model", "exports", *[f"mean_{lvl}" for lvl in LEVELS], "overall", "rank")


MODEL_LEADERBOARD_REPORT_SQL = """
WITH k AS (SELECT *, regexp_replace(llm, '^\\s+|\\s+$', '', 'g') AS model FROM leaderboard_rows),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY export_id, model ORDER BY {first}) AS rn FROM k) WHERE rn = 1),
n AS (SELECT model, {casts} FROM f),
g AS (SELECT model, count(*) AS exports, avg(a1) AS mean_a1, avg(a2) AS mean_a2, avg(b1) AS mean_b1, avg(b2) AS mean_b2,
             avg(c1) AS mean_c1, avg(c2) AS mean_c2 FROM n GROUP BY model),
o AS (SELECT *, (coalesce(mean_a1,0)+coalesce(mean_a2,0)+coalesce(mean_b1,0)+coalesce(mean_b2,0)+coalesce(mean_c1,0)+coalesce(mean_c2,0))
               / nullif((mean_a1 IS NOT NULL)::INT+(mean_a2 IS NOT NULL)::INT+(mean_b1 IS NOT NULL)::INT+(mean_b2 IS NOT NULL)::INT
                        +(mean_c1 IS NOT NULL)::INT+(mean_c2 IS NOT NULL)::INT, 0) AS overall FROM g)
SELECT *, dense_rank() OVER (ORDER BY round(overall, 9) DESC NULLS LAST) AS rank FROM o
""".format(first=FIRST_ROW_SQL, casts=", ".join(
    f"CASE WHEN regexp_matches(regexp_replace({lvl}_total, '^\\s+|\\s+$', '', 'g'), "
    f"'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
    f"THEN CAST(regexp_replace({lvl}_total, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS {lvl}" for lvl in LEVELS))


def model_leaderboard_report(spark: SparkSession, base: str) -> DataFrame:
    """Models ranked by their mean exam totals across all exports."""
    return model_ranking(leaderboard(spark, base))


def score_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per score column: exact count of parsable cells and approximate median and 90th percentile,
    all 30 columns computed in one aggregation pass (no row explosion)."""
    cols = score_columns(rows)
    aggs = []
    for c in cols:
        v = decimal_or_null(c)
        aggs += [F.count(v).alias(f"{c}__n"), F.percentile_approx(v, [0.5, 0.9], accuracy).alias(f"{c}__p")]
    wide = rows.agg(*aggs)
    stacked = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__p").alias("p")) for c in cols
    ])).alias("s"))
    return stacked.select("s.column_name", F.col("s.n").cast("bigint").alias("n"), F.col("s.p")[0].alias("p50"),
                          F.col("s.p")[1].alias("p90"))


def approx_score_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of every leaderboard score column."""
    return score_quantiles(leaderboard(spark, base))


# ---------------------------------------------------------------------------
# entities from leaderboard names
# ---------------------------------------------------------------------------

def ensure_model_elements(elements: DataFrame, names: DataFrame, project_id: int = 1,
                          description: str = "leaderboard model") -> DataFrame:
    """The element table after making sure a model element exists for every name.

    Key: (type 'model' in any case, exact name, project). Matching elements get
    ``description``; missing names get new elements with ids above the maximum in name order.
    """
    key = F.when((F.lower(F.col("type_spec")) == "model") & (F.col("project_id") == project_id), F.col("name"))
    wanted = names.select(F.col("name").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    marked = elements.withColumn("_k", key).join(wanted.withColumn("_hit", F.lit(True)), "_k", "left")
    kept = marked.select(*[F.when(F.col("_hit"), F.lit(description)).otherwise(F.col(c)).alias(c) if c == "description"
                           else F.col(c) for c in elements.columns])
    present = elements.select(key.alias("_k")).where(F.col("_k").isNotNull())
    new = wanted.join(present, "_k", "left_anti")
    created = assign_ids_above(new, elements, "element_id", ["_k"]).select(
        "element_id", F.col("_k").alias("name"), F.lit(description).alias("description"), F.lit("model").alias("type_spec"),
        F.lit(project_id).cast("bigint").alias("project_id"))
    return kept.unionByName(created.select(*elements.columns))


ENSURE_ENTITY_SQL = """
WITH names AS (SELECT DISTINCT regexp_replace(llm, '^\\s+|\\s+$', '', 'g') AS name FROM leaderboard_rows),
present AS (SELECT DISTINCT name FROM element_rows WHERE lower(type_spec) = 'model' AND project_id = 1)
SELECT element_id, name,
       CASE WHEN lower(type_spec) = 'model' AND project_id = 1 AND name IN (SELECT name FROM names)
            THEN 'leaderboard model' ELSE description END AS description, type_spec, project_id
FROM element_rows
UNION ALL
SELECT (SELECT max(element_id) FROM element_rows) + row_number() OVER (ORDER BY name), name, 'leaderboard model', 'model', 1
FROM names WHERE name NOT IN (SELECT name FROM present)
"""


def ensure_entity(spark: SparkSession, base: str) -> DataFrame:
    """A model element for every leaderboard model name; the element table is rewritten."""
    wh = job_warehouse(spark, base, "ensure_entity")
    names = leaderboard(spark, base).select(strip_ws("llm").alias("name"))
    return wh.overwrite(ELEMENT, ensure_model_elements(wh.read(ELEMENT), names))


def tool_batch(rows: DataFrame) -> DataFrame:
    return rows.select(strip_ws("llm").alias("name"), strip_ws("closed_open").alias("licensing"), "export_id", "row_no")


def upsert_tools(tools: DataFrame, rows: DataFrame) -> DataFrame:
    """Tools upserted from leaderboard rows on stripped name (last row in export/row order wins)."""
    return upsert(tools, tool_batch(rows), strip_ws("name"), "name", "tool_id",
                  {"name": "name", "licensing": "licensing"}, ["export_id", "row_no"])


UPSERT_ROWS_SQL = """
WITH b AS (SELECT regexp_replace(llm, '^\\s+|\\s+$', '', 'g') AS name,
                  regexp_replace(closed_open, '^\\s+|\\s+$', '', 'g') AS licensing, export_id, row_no FROM leaderboard_rows),
last AS (SELECT name, licensing FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY export_id DESC, row_no DESC) AS rn
                                      FROM b) WHERE rn = 1),
first AS (SELECT name, export_id, row_no FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY export_id, row_no) AS rn
                                               FROM b) WHERE rn = 1),
t AS (SELECT *, regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS k FROM tool_rows)
SELECT t.tool_id, CASE WHEN last.name IS NOT NULL THEN last.name ELSE t.name END AS name, t.version, t.source,
       CASE WHEN last.name IS NOT NULL THEN last.licensing ELSE t.licensing END AS licensing
FROM t LEFT JOIN last ON t.k = last.name
UNION ALL
SELECT (SELECT max(tool_id) FROM tool_rows) + row_number() OVER (ORDER BY first.export_id, first.row_no), last.name,
       NULL, NULL, last.licensing
FROM last JOIN first USING (name) WHERE last.name NOT IN (SELECT k FROM t)
"""


def upsert_rows(spark: SparkSession, base: str) -> DataFrame:
    """Upsert tools from leaderboard rows on tool name and rewrite the tool table."""
    wh = job_warehouse(spark, base, "upsert_rows")
    return wh.overwrite(TOOL, upsert_tools(wh.read(TOOL), leaderboard(spark, base)))


def new_tool_ids(tools: DataFrame, rows: DataFrame) -> DataFrame:
    """Ids above the current maximum for names no tool has yet, in order of first arrival."""
    batch = tool_batch(rows).where(F.col("name").isNotNull())
    first = batch.groupBy("name").agg(F.min(F.struct("export_id", "row_no")).alias("_first"))
    new = first.join(tools.select(strip_ws("name").alias("name")), "name", "left_anti")
    return assign_ids_above(new, tools, "tool_id", ["_first"]).select("name", "tool_id")


ASSIGN_IDS_SQL = """
WITH b AS (SELECT regexp_replace(llm, '^\\s+|\\s+$', '', 'g') AS name, export_id, row_no FROM leaderboard_rows),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY export_id, row_no) AS rn FROM b) WHERE rn = 1)
SELECT name, (SELECT max(tool_id) FROM tool_rows) + row_number() OVER (ORDER BY export_id, row_no) AS tool_id
FROM f WHERE name NOT IN (SELECT regexp_replace(name, '^\\s+|\\s+$', '', 'g') FROM tool_rows)
"""


def assign_ids(spark: SparkSession, base: str) -> DataFrame:
    """New tool names with consecutive ids above the current maximum, in arrival order."""
    return new_tool_ids(read_table(spark, base, TOOL), leaderboard(spark, base))


# ---------------------------------------------------------------------------
# score changes between exports
# ---------------------------------------------------------------------------

SCORE_TRENDS_SQL = f"""
WITH k AS (SELECT *, regexp_replace(llm, '^\\s+|\\s+$', '', 'g') AS model FROM leaderboard_rows),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY export_id, model ORDER BY {FIRST_ROW_SQL}) AS rn FROM k) WHERE rn = 1),
u AS (SELECT * FROM f UNPIVOT INCLUDE NULLS (cell FOR level_col IN (a1_total, a2_total, b1_total, b2_total, c1_total, c2_total))),
v AS (SELECT model, substr(level_col, 1, 2) AS level, export_id,
             CASE WHEN regexp_matches(regexp_replace(cell, '^\\s+|\\s+$', '', 'g'), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
                  THEN CAST(regexp_replace(cell, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS total FROM u)
SELECT model, level, export_id, total,
       lag(export_id) OVER (PARTITION BY model, level ORDER BY export_id) AS previous_export,
       lag(total) OVER (PARTITION BY model, level ORDER BY export_id) AS previous_total,
       total - lag(total) OVER (PARTITION BY model, level ORDER BY export_id) AS change
FROM v
"""


def score_trends(rows: DataFrame) -> DataFrame:
    """Per model (stripped name) and exam level: each export's total (first row of the model in
    the export) next to the previous export's total in export order, and the change.

    The window is partitioned by (model, level); a model present in most exports still has
    only one row per export and level, so partitions stay as large as the export count.
    """
    from pyspark.sql import Window

    first = first_rows(rows.withColumn("model", strip_ws("llm")), ["export_id", "model"])
    long = (melt(first.select("model", "export_id", *[decimal_or_null(c).alias(c) for c in TOTAL_COLUMNS]),
                 ["model", "export_id"], TOTAL_COLUMNS, "level_col", "total")
            .withColumn("level", F.substring("level_col", 1, 2)).drop("level_col"))
    w = Window.partitionBy("model", "level").orderBy("export_id")
    return long.select("model", "level", "export_id", "total",
                       F.lag("export_id").over(w).alias("previous_export"),
                       F.lag("total").over(w).alias("previous_total"),
                       (F.col("total") - F.lag("total").over(w)).alias("change"))


def model_score_trends(spark: SparkSession, base: str) -> DataFrame:
    """How each model's exam totals move from one leaderboard export to the next."""
    return score_trends(leaderboard(spark, base))
