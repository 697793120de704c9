"""Values at and beyond the edges of what a job accepts."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from scorehouse.functions.times import observed_at
from scorehouse.plans.bias import flatten_json
from scorehouse.plans.checks import dataset_choice
from scorehouse.sources.csv import scan_run_tree
from scorehouse.streaming.jobs import stream_late_results


def test_deeply_nested_leaf_is_kept(spark):
    document = 7
    for _ in range(70):
        document = {"a": document}
    rows = flatten_json(spark.createDataFrame([("r", json.dumps(document))], "run string, t string"), ["run"], "t").collect()
    assert [(r.param_name, r.param_value) for r in rows] == [("_".join("a" * 70), "7")]


@pytest.mark.parametrize("datasets,policy", [(2, "single"), (0, "lowest")])
def test_dataset_policy_fails_whichever_column_is_read(spark, datasets, policy):
    elements = spark.createDataFrame([(i, "dataset") for i in range(datasets)], "element_id long, type_spec string")
    for column in ("dataset_id", "policy", "datasets"):
        with pytest.raises(Exception, match="dataset"):
            dataset_choice(elements, [policy]).select(column).collect()


def test_only_utc_offsets_are_read(spark):
    texts = spark.createDataFrame([("2025-06-01T00:30:00+0200",), ("2025-06-01T00:30:00+0000",)], "t string")
    assert [r.ok for r in texts.select(observed_at("t").isNotNull().alias("ok")).collect()] == [False, True]


def test_folder_names_come_back_unchanged(spark, scratch):
    folder = os.path.join(scratch, "run 1", "de_de", "a+b %")
    os.makedirs(folder)
    with open(os.path.join(folder, "0123_evaluations.csv"), "w") as f:
        f.write("x;y\n1;2\n")
    row = scan_run_tree(spark, scratch).first()
    assert (row.path_run, row.path_model, row.path_file) == ("run 1", "a+b %", "0123_evaluations.csv")


def test_half_a_second_over_the_limit_is_late(spark, scratch):
    start = dt.datetime(2026, 1, 1)
    rows = [(i, "run", "model", "metric", "family", 0.5, start, start + dt.timedelta(seconds=s)) for i, s in enumerate([3600, 3600.5, 3601])]
    schema = ("result_id long, run_name string, model_name string, metric_name string, metric_family string, "
              "metric_value double, observed_at timestamp, received_at timestamp")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(scratch, "long_results.parquet"))
    assert sorted(r.result_id for r in stream_late_results(spark, scratch).collect()) == [1, 2]
