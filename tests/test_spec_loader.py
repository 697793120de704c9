"""The spec-driven loader and the fail-the-job checks, on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from scorehouse.operators.checks import spec_problems
from scorehouse.plans.checks import dataset_choice, pairing_counts
from scorehouse.sources.warehouse import Warehouse

PARENT = "pid long, name string, kind string"
CHILD = "cid long, parent_id long, label string, score double"


def _warehouse(spark, scratch, parents):
    wh = Warehouse(spark, scratch, schemas={"parent": StructType.fromDDL(PARENT), "child": StructType.fromDDL(CHILD)})
    wh.append("parent", spark.createDataFrame(parents, PARENT))
    return wh


def test_spec_problems(spark):
    problems = spec_problems(spark, StructType.fromDDL(CHILD), ["label", "extra"], "cid").collect()
    assert sorted(tuple(r) for r in problems) == [("unknown column", "extra"), ("unmapped required", "parent_id"),
                                                   ("unmapped required", "score")]


def test_checks_fail_when_asked(spark):
    evals = spark.createDataFrame([(1,), (2,), (None,)], "eval_id long")
    tools = spark.createDataFrame([(7,)], "tool_id long")
    row = pairing_counts(evals, tools).collect()[0]
    assert (row.evaluations, row.tools, row.pairs, row.status) == (2, 1, 1, "unequal")
    with pytest.raises(Exception, match="counts differ"):
        pairing_counts(evals, tools, strict=True).collect()
    with pytest.raises(Exception, match="no evaluations or no tools"):
        pairing_counts(evals, tools.where("false")).collect()
    elements = spark.createDataFrame([(3, "Dataset"), (5, "dataset"), (9, "model")], "element_id long, type_spec string")
    assert {r.policy: r.dataset_id for r in dataset_choice(elements, ["lowest", "highest"]).collect()} == {"lowest": 3, "highest": 5}
    with pytest.raises(Exception, match="exactly one"):
        dataset_choice(elements, ["single"]).collect()
