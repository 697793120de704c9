"""Streaming jobs over long results (arriving measurements) and bias-test evaluation files.

Sources are Parquet files read with a file stream in arrival order. Each job takes the folder (or glob) the files arrive in, an output
folder and a checkpoint folder; the ``(spark, base)`` entry points stream the table of the
same name and return the final sink contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorehouse.functions.text import strip_ws
from scorehouse.operators.keys import lookup_key
from scorehouse.plans.bias import PASS_RATE_SUMMARY_SQL, SLICE, apply_tolerance, tolerances, verdict_counts
from scorehouse.session import run_dir
from scorehouse.sources.tables import read_table, table_path
from scorehouse.streaming.sinks import FirstSeenSink, VersionSink, first_copies, run_to_end

LATE_SECONDS = 3600


# What the long-result streams hold after the whole table has arrived.
FIRST_COPIES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY result_id ORDER BY received_at, observed_at,
                               lower(regexp_replace(metric_name, '^\\s+|\\s+$', '', 'g')) NULLS FIRST, metric_value NULLS FIRST) AS rn
  FROM long_results) WHERE rn = 1
"""

STREAM_LONG_RESULTS_DEDUPE_SQL = f"""
SELECT result_id, run_name, model_name, metric_name, metric_family, metric_value,
       CAST(observed_at AS TIMESTAMP) AS observed_at, CAST(received_at AS TIMESTAMP) AS received_at
FROM ({FIRST_COPIES_SQL})
"""

STREAM_LATE_RESULTS_SQL = f"""
SELECT result_id, model_name, metric_name, CAST(observed_at AS TIMESTAMP) AS observed_at,
       CAST(received_at AS TIMESTAMP) AS received_at,
       CAST(floor(epoch_us(received_at) / 1e6 - epoch_us(observed_at) / 1e6) AS BIGINT) AS lag_seconds
FROM ({FIRST_COPIES_SQL})
WHERE epoch_us(received_at) - epoch_us(observed_at) > CAST(3600000000 AS BIGINT)
"""

STREAM_LOAD_LONG_MEASURES_SQL = f"""
SELECT f.result_id, m.metric_id, f.run_name, f.model_name, f.metric_value AS value, CAST(f.observed_at AS TIMESTAMP) AS observed_at
FROM ({FIRST_COPIES_SQL}) f
LEFT JOIN (SELECT name, min(metric_id) AS metric_id FROM metric_catalog GROUP BY name) m ON f.metric_name = m.name
"""

STREAM_METRIC_HOURLY_SQL = f"""
SELECT CAST(time_bucket(INTERVAL 1 HOUR, observed_at) AS TIMESTAMP) AS window_start,
       lower(regexp_replace(metric_name, '^\\s+|\\s+$', '', 'g')) AS metric,
       count(*) AS results, count(metric_value) AS valued, avg(metric_value) AS mean_value
FROM ({FIRST_COPIES_SQL}) GROUP BY 1, 2
"""


# The pass-rate stream ends where the batch summary of the whole table is.
STREAM_PASS_RATE_SUMMARY_SQL = PASS_RATE_SUMMARY_SQL


def file_stream(spark: SparkSession, source: str, schema) -> DataFrame:
    """All files that wait when a batch starts, as one batch."""
    return spark.readStream.schema(schema).parquet(source)


def arrival() -> list:
    """The order in which deliveries of one result count: as received, of several the lowest time, metric and value."""
    return ["received_at", "observed_at", F.lower(strip_ws("metric_name")), "metric_value"]


def _source(base: str, name: str) -> str:
    # A file stream needs a folder or a glob; the glob matches the table's file or folder.
    return table_path(base, name) + "*"


# ---------------------------------------------------------------------------
# long results
# ---------------------------------------------------------------------------

def dedupe_results(spark: SparkSession, source: str, schema, out: str, checkpoint: str, transform=None) -> FirstSeenSink:
    """Stream results and append each result_id once (its earliest-received copy) to ``out``."""
    sink = FirstSeenSink(spark, out, "result_id", schema.names, transform)
    run_to_end(first_copies(file_stream(spark, source, schema), "result_id", arrival()), sink, checkpoint,
               output_mode="update")
    return sink


def stream_long_results_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """Every long result once, redeliveries dropped, through a restartable stream."""
    root = run_dir(spark, "stream_long_results_dedupe")
    schema = read_table(spark, base, "long_results").schema
    sink = dedupe_results(spark, _source(base, "long_results"), schema, f"{root}/out", f"{root}/checkpoint")
    return sink.result().select(*schema.names)


def stream_load_long_measures(spark: SparkSession, base: str) -> DataFrame:
    """Arriving long results upserted into a measure sink on result_id, metric names resolved."""
    root = run_dir(spark, "stream_load_long_measures")
    schema = read_table(spark, base, "long_results").schema
    catalog = read_table(spark, base, "metric_catalog")

    def to_measure(rows: DataFrame) -> DataFrame:
        resolved = lookup_key(rows, "metric_name", catalog, "name", "metric_id", "metric_id", fail_on_many=False)
        return resolved.select("result_id", "metric_id", "run_name", "model_name", F.col("metric_value").alias("value"),
                               "observed_at")

    sink = dedupe_results(spark, _source(base, "long_results"), schema, f"{root}/out", f"{root}/checkpoint", to_measure)
    return sink.result()


def stream_late_results(spark: SparkSession, base: str, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Results whose first copy arrived more than ``late_seconds`` after it was measured."""
    root = run_dir(spark, "stream_late_results")
    schema = read_table(spark, base, "long_results").schema

    def with_lag(rows: DataFrame) -> DataFrame:
        lag = F.floor((F.unix_micros("received_at") - F.unix_micros("observed_at")) / F.lit(1_000_000)).cast("bigint")
        return rows.select("result_id", "model_name", "metric_name", "observed_at", "received_at", lag.alias("lag_seconds"))

    sink = dedupe_results(spark, _source(base, "long_results"), schema, f"{root}/out", f"{root}/checkpoint", with_lag)
    lag = F.unix_micros("received_at") - F.unix_micros("observed_at")  # lag_seconds is rounded down
    return sink.result().where(lag > late_seconds * 1_000_000)


class WindowPartials:
    """Hourly window results kept as one folder of partial sums per micro-batch; the result
    adds the partials up. Each batch holds only the results first seen in it, so every result
    counts once, and a replayed batch rewrites its own folder."""

    def __init__(self, sink: FirstSeenSink):
        self.sink = sink

    @staticmethod
    def partial(rows: DataFrame) -> DataFrame:
        return (rows.groupBy(F.window("observed_at", "1 hour").start.alias("window_start"),
                             F.lower(strip_ws("metric_name")).alias("metric"))
                .agg(F.count(F.lit(1)).alias("results"), F.count("metric_value").alias("valued"),
                     F.sum("metric_value").alias("value_sum")))

    def result(self) -> DataFrame:
        parts = self.sink.result()
        return (parts.groupBy("window_start", "metric")
                .agg(F.sum("results").alias("results"), F.sum("valued").alias("valued"), F.sum("value_sum").alias("s"))
                .select("window_start", "metric", F.col("results").cast("bigint").alias("results"),
                        F.col("valued").cast("bigint").alias("valued"), F.try_divide("s", "valued").alias("mean_value")))


def hourly_metric_stream(spark: SparkSession, source: str, schema, out: str, checkpoint: str) -> WindowPartials:
    """Hourly event-time windows per metric (trimmed, lower-cased) with distinct results, valued
    results and the mean value; ``.result()`` gives the current table.

    Every result counts once, as its earliest-received copy (kept in the state store), and rows
    however late still add to their window: each batch writes the partial sums of its new results.
    """
    sink = FirstSeenSink(spark, out, "result_id", schema.names, WindowPartials.partial)
    run_to_end(first_copies(file_stream(spark, source, schema), "result_id", arrival()), sink, checkpoint, output_mode="update")
    return WindowPartials(sink)


def stream_metric_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly per-metric counts and means of the long results, kept current by a stream."""
    root = run_dir(spark, "stream_metric_hourly")
    schema = read_table(spark, base, "long_results").schema
    sink = hourly_metric_stream(spark, _source(base, "long_results"), schema, f"{root}/out", f"{root}/checkpoint")
    return sink.result().select("window_start", "metric", "results", "valued", "mean_value")


STREAM_LATEST_RESULTS_SQL = """
SELECT model, metric, metric_value AS value, CAST(observed_at AS TIMESTAMP) AS observed_at, result_id FROM (
  SELECT *, row_number() OVER (PARTITION BY model, metric ORDER BY observed_at DESC, result_id DESC, metric_value DESC) AS rn FROM (
    SELECT *, regexp_replace(model_name, '^\\s+|\\s+$', '', 'g') AS model, lower(regexp_replace(metric_name, '^\\s+|\\s+$', '', 'g')) AS metric
    FROM long_results WHERE metric_value IS NOT NULL AND NOT isnan(metric_value)))
WHERE rn = 1
"""


def latest_result_stream(spark: SparkSession, source: str, schema, out: str, checkpoint: str) -> VersionSink:
    """The current value of every model (trimmed) and metric (trimmed, lower-cased) as results arrive in any order.

    The state store keeps the latest row per model and metric: the highest time, then result id, then value. Late rows
    and redeliveries never replace it. Each batch writes the pairs it touched."""
    valued = file_stream(spark, source, schema).where("metric_value is not null and not isnan(metric_value)")
    latest = valued.groupBy(strip_ws("model_name").alias("model"), F.lower(strip_ws("metric_name")).alias("metric")) \
        .agg(F.max(F.struct("observed_at", "result_id", F.col("metric_value").alias("value"))).alias("row"))
    sink = VersionSink(spark, out, ["model", "metric"], "row")
    run_to_end(latest, sink, checkpoint, output_mode="update")
    return sink


def stream_latest_results(spark: SparkSession, base: str) -> DataFrame:
    """The current value of every metric per model, kept by a stream."""
    root = run_dir(spark, "stream_latest_results")
    schema = read_table(spark, base, "long_results").schema
    sink = latest_result_stream(spark, _source(base, "long_results"), schema, f"{root}/out", f"{root}/checkpoint")
    return sink.result().select("model", "metric", "value", "observed_at", "result_id")


# ---------------------------------------------------------------------------
# bias-test pass rates
# ---------------------------------------------------------------------------

def pass_rate_stream(spark: SparkSession, source: str, schema, configs: DataFrame, out: str, checkpoint: str) -> VersionSink:
    """Verdict counts per folder and slice, maintained as evaluation files arrive. Each batch writes the counts it
    changed; counts only grow, so the highest are current. They are checked against the tolerances when read."""
    counts = verdict_counts(file_stream(spark, source, schema))
    counts = counts.select(*SLICE, F.struct("passed_nr", "failed_nr", "error_nr").alias("counts"))
    sink = VersionSink(spark, out, SLICE, "counts", lambda rows: apply_tolerance(rows, tolerances(configs)))
    run_to_end(counts, sink, checkpoint, output_mode="update")
    return sink


def stream_pass_rate_summary(spark: SparkSession, base: str) -> DataFrame:
    """The bias-test pass-rate summary, maintained while evaluation files arrive."""
    root = run_dir(spark, "stream_pass_rate_summary")
    schema = read_table(spark, base, "bias_evaluations").schema
    sink = pass_rate_stream(spark, _source(base, "bias_evaluations"), schema, read_table(spark, base, "run_configs"),
                            f"{root}/out", f"{root}/checkpoint")
    cols = SLICE + ["passed_nr", "failed_nr", "error_nr", "passed_pct", "failed_pct", "total", "tolerance",
                    "tolerance_evaluation"]
    return sink.result().select(*cols)
