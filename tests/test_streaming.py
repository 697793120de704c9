"""Streaming jobs: results equal the batch answer, and a stop followed by a restart from
saved progress neither loses nor repeats rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from scorehouse.plans import bias
from scorehouse.sources.tables import read_table
from scorehouse.streaming.jobs import STREAM_LATEST_RESULTS_SQL, latest_result_stream, pass_rate_stream
from tests.helpers import same_rows


def _split_by_arrival(spark, base, folder, parts):
    """The long results cut into ``parts`` files in received_at order (the arrival order)."""
    long = read_table(spark, base, "long_results")
    ordered = long.withColumn("_slot", F.ntile(parts).over(Window.orderBy("received_at", "result_id")))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(folder, f"part{i:02d}")
        ordered.where(F.col("_slot") == i).drop("_slot").coalesce(1).write.parquet(p)
        paths.append(p)
    return long.schema, paths


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1], [1, 2, 0]])
def test_latest_results_do_not_depend_on_arrival(spark, odd, scratch, order):
    schema, paths = _split_by_arrival(spark, odd, os.path.join(scratch, "parts"), 3)
    incoming, out, ckpt = (os.path.join(scratch, name) for name in ("incoming", "out", "ckpt"))
    os.makedirs(incoming)
    for i in order:  # a restart for each part
        os.rename(paths[i], os.path.join(incoming, f"part{i}"))
        sink = latest_result_stream(spark, incoming + "/*", schema, out, ckpt)
    got, expected = same_rows(sink.result().select("model", "metric", "value", "observed_at", "result_id"), odd, STREAM_LATEST_RESULTS_SQL)
    assert got == expected


def test_pass_rate_stream_equals_batch(spark, small, scratch):
    evals = read_table(spark, small, "bias_evaluations")
    incoming = os.path.join(scratch, "incoming")
    evals.repartition(4, "file_name").write.parquet(incoming)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    sink = pass_rate_stream(spark, incoming, evals.schema, read_table(spark, small, "run_configs"), out, ckpt)
    cols = bias.SLICE + ["passed_nr", "failed_nr", "error_nr", "total", "tolerance_evaluation"]
    got = sorted(tuple(r) for r in sink.result().select(*cols).collect())
    assert got == sorted(tuple(r) for r in bias.pass_rate_summary(spark, small).select(*cols).collect())


def test_pass_rate_stream_restart_counts_nothing_twice(spark, small, scratch):
    evals = read_table(spark, small, "bias_evaluations")
    parts = os.path.join(scratch, "parts")
    half = F.pmod(F.xxhash64("file_name"), F.lit(2)) == 0
    assert evals.where(half).count() > 0 and evals.where(~half).count() > 0
    evals.where(half).write.parquet(os.path.join(parts, "early"))
    evals.where(~half).write.parquet(os.path.join(parts, "late"))
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    configs = read_table(spark, small, "run_configs")
    os.rename(os.path.join(parts, "early"), os.path.join(incoming, "early"))
    pass_rate_stream(spark, incoming + "/*", evals.schema, configs, out, ckpt)
    os.rename(os.path.join(parts, "late"), os.path.join(incoming, "late"))
    sink = pass_rate_stream(spark, incoming + "/*", evals.schema, configs, out, ckpt)
    # Running again with nothing new must not change the table.
    sink = pass_rate_stream(spark, incoming + "/*", evals.schema, configs, out, ckpt)
    cols = bias.SLICE + ["passed_nr", "failed_nr", "error_nr", "total", "tolerance_evaluation"]
    got = sorted(tuple(r) for r in sink.result().select(*cols).collect())
    assert got == sorted(tuple(r) for r in bias.pass_rate_summary(spark, small).select(*cols).collect())
