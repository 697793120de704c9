"""Physical-plan properties: no Python in the hot path, single scans where one suffices,
filters pushed into the scans, and results that do not depend on the partition count."""

from __future__ import annotations

import pytest

from scorehouse.plans import leaderboard, reports


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_melt_scans_the_results_once(spark, small):
    from scorehouse.sources.tables import read_table

    out, _ = leaderboard.batch_measures(read_table(spark, small, "leaderboard_rows"), read_table(spark, small, "metric_catalog"))
    plan = executed_plan(out)
    assert plan.count("leaderboard_rows.parquet") == 1


def test_filters_reach_the_scan(spark, small):
    plan = executed_plan(leaderboard.preview_rows(spark, small))
    assert "row_no" in plan.split("PushedFilters:")[1].split("]")[0]
    plan = executed_plan(reports.filter_equals(spark, small))
    assert "EqualTo(measurand_id,1)" in plan


def test_ids_do_not_depend_on_shuffle_partitions(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in leaderboard.assign_ids(spark, small).collect()))
            results.append(sorted(tuple(r) for r in leaderboard.dedupe_keep_last(spark, small).collect()))
        assert results[0] == results[2] and results[1] == results[3]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def most_rows(df) -> int:
    """The most rows that one step of the plan of ``df`` returns."""
    def walk(node):
        kind = node.getClass().getSimpleName()
        inner = node.executedPlan() if kind == "AdaptiveSparkPlanExec" else node.plan() if kind.endswith("QueryStageExec") else None
        found = node.metrics().get("numOutputRows")
        below = [inner] if inner else [node.children().apply(i) for i in range(node.children().size())]
        return max([found.get().value() if found.isDefined() else 0, *map(walk, below)])

    df.collect()
    return walk(df._jdf.queryExecution().executedPlan())


def test_tools_that_share_a_name_are_not_paired_to_count_their_exports(spark):
    rows = spark.range(300).selectExpr("string(id) as export_id", "0L as row_no", "'A' as llm")
    tools = spark.range(300).selectExpr("id as tool_id", "'A' as name")
    observations = spark.range(400).selectExpr("id as obs_id", "id as tool_id")
    paired, unmatched = leaderboard.pair_or_place(rows, tools, observations)
    assert paired.count() == 300 * 300
    assert unmatched.count() == 100
    assert most_rows(unmatched) <= 1000
