"""Measures for single observations: each takes the scores of its tool's newest result row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorehouse.functions.text import fill_missing, strip_ws
from scorehouse.operators.ordinals import with_ordinal
from scorehouse.operators.reshape import melt
from scorehouse.plans.common import job_warehouse, write_report
from scorehouse.plans.leaderboard import FIRST_ROW_SQL, SCORE_COLUMNS, leaderboard, leaderboard_metrics
from scorehouse.plans.rag import append_measure_rows
from scorehouse.schema import MEASURE, METRIC, OBSERVATION, TOOL
from scorehouse.sources.warehouse import Warehouse


def newest_first(rows: DataFrame) -> DataFrame:
    """The distinct result rows with ``place``, their position from 0: highest export first, then by row number and all
    other columns."""
    rest = [F.col(f"`{c}`") for c in rows.columns if c not in ("export_id", "row_no")]
    return with_ordinal(rows.distinct(), [F.col("export_id").desc(), F.col("row_no"), *rest], name="place", start=0).checkpoint()


def tool_places(results: DataFrame, tools: DataFrame, observations: DataFrame) -> DataFrame:
    """``tool_id``, ``pairing`` and ``place`` of each tool's result row: the first that has its name, or else the row at the
    position of the tool's first observation, if there are that many rows."""
    first = results.groupBy(strip_ws("llm").alias("name")).agg(F.min("place").alias("place"))
    by_name = tools.select("tool_id", strip_ws("name").alias("name")).join(first, "name").groupBy("tool_id").agg(F.min("place").alias("place"))
    numbered = with_ordinal(observations.select("obs_id", "tool_id"), ["obs_id"], name="place", start=0)
    by_order = numbered.where("tool_id is not null").groupBy("tool_id").agg(F.min("place").alias("place"))
    by_order = by_order.join(by_name, "tool_id", "left_anti").join(results.select("place"), "place", "left_semi")
    return by_name.select("tool_id", F.lit("by_name").alias("pairing"), "place").union(by_order.select("tool_id", F.lit("by_order"), "place"))


def observation_measures(rows: DataFrame, tools: DataFrame, observations: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(a measure for each observation and leaderboard metric, observations without a result row, metrics without a column).

    Observations meet one wide row each, and only then are its cells turned into rows, so a tool with very many
    observations costs one row for each of them in the join.
    """
    metrics = leaderboard_metrics(catalog).distinct()
    cells = [c for c in rows.columns if c not in ("export_id", "row_no")]
    results = newest_first(rows)
    placed = tool_places(results, tools, observations).join(results, "place")
    clean = placed.select("tool_id", "pairing", "export_id", "row_no", *[fill_missing(c).alias(c) for c in cells])
    joined = observations.select(F.col("obs_id").alias("observation_id"), "tool_id").join(clean, "tool_id")
    long = melt(joined, ["observation_id", "pairing", "export_id", "row_no"], cells, "name", "value").join(metrics, "name")
    measures = long.select("observation_id", "metric_id", "pairing", "export_id", "row_no", "value", "unit")
    without = observations.join(placed.select("tool_id"), "tool_id", "left_anti").select("obs_id", "tool_id")
    return measures, without, metrics.where(~F.col("name").isin(rows.columns))


def load_scores(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Append a measure for each observation and leaderboard metric that the warehouse doesn't hold yet with this
    value; returns them all. Observations without a result row and metrics without a column are reported."""
    catalog = wh.read(METRIC)
    measures, without, missing = observation_measures(rows, wh.read(TOOL), wh.read(OBSERVATION), catalog)
    write_report(wh, "observations_without_result", without)
    write_report(wh, "metrics_without_column", missing)
    measures = wh.overwrite("observation_scores", measures)
    same = ["observation_id", "metric_id", "value", "unit"]
    held = wh.read(MEASURE).join(leaderboard_metrics(catalog).select("metric_id"), "metric_id", "left_semi").select(*same)
    append_measure_rows(wh, measures.select(*same, F.lit("").alias("error"), F.lit(0.0).alias("uncertainty")).join(held, same, "left_anti"))
    return measures


OBSERVATION_MEASURES_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (ORDER BY export_id DESC, {FIRST_ROW_SQL}) - 1 AS place
           FROM (SELECT DISTINCT * FROM leaderboard_rows)),
n AS (SELECT t.tool_id, min(place) AS place FROM tool_rows t
      JOIN r ON regexp_replace(t.name, '^\\s+|\\s+$', '', 'g') = regexp_replace(r.llm, '^\\s+|\\s+$', '', 'g') GROUP BY 1),
o AS (SELECT tool_id, min(place) AS place FROM (SELECT tool_id, row_number() OVER (ORDER BY obs_id) - 1 AS place FROM observation_rows)
      WHERE tool_id IS NOT NULL AND tool_id NOT IN (SELECT tool_id FROM n) GROUP BY 1),
p AS (SELECT tool_id, 'by_name' AS pairing, place FROM n UNION ALL SELECT tool_id, 'by_order', place FROM o),
u AS (SELECT * FROM (SELECT tool_id, pairing, r.* FROM p JOIN r USING (place))
      UNPIVOT INCLUDE NULLS (cell FOR name IN ({", ".join(SCORE_COLUMNS)})))
SELECT b.obs_id AS observation_id, m.metric_id, u.pairing, u.export_id, u.row_no,
       coalesce(nullif(regexp_replace(cell, '^\\s+|\\s+$', '', 'g'), ''), 'Not Available') AS value, m.description AS unit
FROM observation_rows b JOIN u USING (tool_id) JOIN metric_catalog m ON m.name = u.name AND m.family = 'leaderboard'
"""


def load_observation_measures(spark: SparkSession, base: str) -> DataFrame:
    """Every observation's measures from its tool's newest leaderboard scores."""
    return load_scores(job_warehouse(spark, base, "load_observation_measures"), leaderboard(spark, base))
