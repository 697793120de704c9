"""Ids, lookups, get-or-create, keep-last and upsert on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from scorehouse.operators.ordinals import assign_ids_above, with_ordinal


def test_ordinals_do_not_depend_on_partitioning(spark):
    base = spark.range(0, 5000).select(((F.col("id") * 7919) % 10007).alias("k"))
    expected = {r.k: r.ordinal for r in with_ordinal(base.repartition(1), ["k"]).collect()}
    for n in (3, 11):
        got = {r.k: r.ordinal for r in with_ordinal(base.repartition(n), ["k"], partitions=n).collect()}
        assert got == expected
    assert sorted(expected.values()) == list(range(1, 5001))
    assert [k for k, _ in sorted(expected.items(), key=lambda kv: kv[1])] == sorted(expected)


def test_ids_above_the_maximum(spark):
    table = spark.createDataFrame([(3,), (9,)], "id long")
    new = spark.createDataFrame([("b",), ("a",), ("c",)], "n string")
    got = {r.n: r.id for r in assign_ids_above(new, table, "id", ["n"]).collect()}
    assert got == {"a": 10, "b": 11, "c": 12}
    empty = spark.createDataFrame([], "id long")
    assert sorted(r.id for r in assign_ids_above(new, empty, "id", ["n"]).collect()) == [1, 2, 3]


def test_warehouse_versions_append_rewrite_and_compact(spark, scratch):
    from pyspark.sql.types import StructType

    from scorehouse.sources.warehouse import Warehouse

    wh = Warehouse(spark, scratch, schemas={"t": StructType.fromDDL("id long, v string")})
    assert wh.read("t").count() == 0
    assert wh.append("t", spark.createDataFrame([(1, "a")], "id long, v string")) == 1
    assert wh.append("t", spark.createDataFrame([(2, "b"), (3, None)], "id long, v string")) == 2
    assert wh.append("t", spark.createDataFrame([], "id long, v string")) == 0
    assert sorted(tuple(r) for r in wh.read("t").collect()) == [(1, "a"), (2, "b"), (3, None)]
    wh.overwrite("t", wh.read("t").where("id > 1"))
    wh.append("t", spark.createDataFrame([(4, "d")], "id long, v string"))
    assert sorted(r.id for r in wh.read("t").collect()) == [2, 3, 4]
    wh.compact("t", files=1)
    assert len(wh.paths("t")) == 1 and sorted(r.id for r in wh.read("t").collect()) == [2, 3, 4]
    # A version whose write never committed is ignored.
    import os
    os.makedirs(os.path.join(scratch, "t", "99999-append"))
    assert sorted(r.id for r in wh.read("t").collect()) == [2, 3, 4]
    wh.append("t", spark.createDataFrame([(5, "e")], "id long, v string"))
    assert wh.paths("t")[-1].endswith("100000-append")
    assert sorted(r.id for r in wh.read("t").collect()) == [2, 3, 4, 5]


def test_fact_ids_without_order_are_unique_and_consecutive(spark):
    table = spark.createDataFrame([(41,)], "measure_id long")
    rows = spark.range(0, 3000).repartition(7).select(F.col("id").alias("x"))
    ids = sorted(r.measure_id for r in assign_ids_above(rows, table, "measure_id", None).collect())
    assert ids == list(range(42, 3042))
